"""The regex for candidate credentials, and the features that distinguish them from checksums and placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of context characters to inspect on each side of a candidate.
CONTEXT_CHARS = 40

# Documented prefixes of well-known token types.
TOKEN_PREFIXES = """AIza AKIA ASIA eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ rk_live_ sk- sk_live_ xoxb-
    xoxp-""".split()

# Keywords that appear near passwords, other credentials, and random-looking non-secrets, respectively.
PASSWORD_WORDS = "passphrase passwd password pwd".split()
SECRET_WORDS = "apikey auth authorization bearer credential key secret token".split()
NON_SECRET_WORDS = """build checksum commit digest etag fingerprint guid hash id integrity md5 order public request rev
    revision serial sha sha1 sha256 sha512 trace uuid version""".split()

# Word lists for dictionary coverage: placeholder words, and words common in identifiers and URLs.
PLACEHOLDER_WORDS = "change dummy enter example fake here insert placeholder redacted replace sample todo your".split()
COMMON_WORDS = """access account admin api app article auth base blog button cache class client code com config connect
    content controller create data date default delete docs download env environ error event factory field file
    filter form get group handler header home html http image index info input item json key line list load local
    login main manager message method model module name new news node number object option order org page password
    path post product project provider public query read release report request response result search secret server
    service session set setting source start state static status store string system table test text the time title
    token type update url user util value version view web window with word write www""".split()

_SECRET_NAME_PATTERN = "|".join(PASSWORD_WORDS + SECRET_WORDS)
_UNQUOTED_CHAR_PATTERN = r"""[^\s"',;&:=]"""
_PEM_LABEL_PATTERN = "[A-Z ]{0,24}PRIVATE KEY-----"

# Deliberately permissive, since the classifier filters out false positives. No alternative matches mid-word.
CANDIDATE_PATTERN = r"(?<![\w+/-])(?:{})".format(
    "|".join(
        (
            rf"-----BEGIN {_PEM_LABEL_PATTERN}(?:[^-]++-----END {_PEM_LABEL_PATTERN}|(?:\s++[\w+/=]{{16,}}+){{1,200}})",
            # A password embedded in a URL.
            r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s@/]{4,128}+(?=@)",
            # An assigned value that is quoted, contains a digit, or follows a credential keyword.
            r"""(?<=["'])(?<=[=:>][ \t]{0,3}.)[^\s"']{6,}+(?=["'])""",
            rf"(?<=[=:] ?)(?:(?={_UNQUOTED_CHAR_PATTERN}{{0,64}}?\d)|(?<=(?i:{_SECRET_NAME_PATTERN}) ?[=:] ?))"
            rf"(?!/|(?i:bearer) ){_UNQUOTED_CHAR_PATTERN}{{6,}}+(?!:/)=*+(?![\w\"'])",
            # A long token-like string that is not an ordinary word.
            r"(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]|A[KS]IA))[\w+/-]++(?:\.[\w-]{10,}+){0,2}={0,2}",
        )
    )
)


def build_feature_columns(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Build numeric features from a candidate ``value``, its surrounding text and its file ``path``."""
    value, before, after, path = (
        F.coalesce(column, F.lit("")) for column in (value, before, after, path)
    )
    length = F.greatest(F.length(value), F.lit(1))
    before_words = F.lower(F.regexp_replace(before, "([a-z])([A-Z])", "$1 $2"))
    dictionary_pattern = "|".join(
        sorted(PLACEHOLDER_WORDS + COMMON_WORDS, key=len, reverse=True)
    )
    alphabet = F.lit("".join(map(chr, range(0x21, 0x7F))))

    def compute_match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def count_words_since(keywords: list[str]) -> Column:
        """Count the words between the last keyword and the candidate, defaulting to 20 if no keyword matches."""
        trailing_text = F.regexp_extract(
            before_words, f"(?s)^.*{_keyword_pattern(keywords)}(.*)", 1
        )
        return F.when(
            before_words.rlike(_keyword_pattern(keywords)),
            F.regexp_count(trailing_text, F.lit(r"\p{L}+")),
        ).otherwise(20)

    features = {
        "length": length,
        "transitions": F.regexp_count(
            value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")
        )
        / length,
        "repeats": F.regexp_count(value, F.lit(r"(.)(?=\1)")) / length,
        "variety": F.length(alphabet)
        - F.length(F.call_function("translate", alphabet, value, F.lit(""))),
        "digits": compute_match_ratio("[0-9]+"),
        "capitals": compute_match_ratio("[A-Z]+"),
        "hex_digits": compute_match_ratio("[0-9a-fA-F-]+"),
        "dictionary_coverage": compute_match_ratio(f"(?i){dictionary_pattern}"),
        "is_placeholder": value.rlike(
            rf"(?i){'|'.join(PLACEHOLDER_WORDS)}|xxxx|\*\*\*\*|^[$%]?[<{{(\[]|^\$[a-z_]+$"
        ),
        "has_prefix": value.rlike(f"^(?:{'|'.join(TOKEN_PREFIXES)}|-----BEGIN)"),
        "is_assigned": before.rlike(r"""[=:>]\s*["']?\z"""),
        "is_in_address": before.rlike(r"://[^\s:/@]+:\z") & after.startswith("@"),
        "since_password_word": count_words_since(PASSWORD_WORDS),
        "since_secret_word": count_words_since(PASSWORD_WORDS + SECRET_WORDS),
        "since_harmless_word": count_words_since(NON_SECRET_WORDS),
        "secret_word_follows": F.lower(after).rlike(
            _keyword_pattern(PASSWORD_WORDS + SECRET_WORDS)
        ),
        "in_example_path": F.lower(path).rlike(
            _keyword_pattern("doc example fixture mock readme sample spec test".split())
        ),
        "in_settings_path": F.lower(path).rlike(
            _keyword_pattern("conf config credential deploy env secret setting".split())
        ),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _keyword_pattern(keywords: list[str]) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(keywords)})s?(?![\p{{L}}0-9])"
