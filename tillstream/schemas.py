"""Schemas and constants shared by all jobs."""

# Fields of a serialized sale, excluding the producer's ``sale_id``. All are nullable strings.
SALE_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "credit_card_company",
    "credit_card_number",
    "credit_card_expiration_date",
    "category",
    "product_name",
    "sale_price",
    "cost_price",
    "job_title",
    "zipcode",
    "state",
    "city",
    "street",
)

PRICES = ("sale_price", "cost_price")

# Maximum length of a warehouse text column, in code points.
MAX_TEXT_LENGTH = 255

# The message key of a sale whose ``sale_id`` is null.
NULL_KEY = "None"

# Message schema for all topics. ``seq`` is unique within a topic and increases within each partition. ``msg_offset``
# is the offset within the partition; in a file-backed topic it is null unless the producer was given a partition count.
MESSAGE_SCHEMA = (
    "topic string, partition int, msg_offset bigint, seq bigint, msg_key string, msg_value string, "
    "sent_at timestamp, headers map<string,string>"
)

# Schema of Spark's ``binaryFile`` source. Streaming reads require an explicit schema.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
