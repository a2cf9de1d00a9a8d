"""Language identification that combines four sources of evidence using Bayes' rule.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host, domain, suffix)

The text likelihood comes from character trigrams. Text-only posteriors are aggregated over the whole input: by
declared language, to estimate how reliable declarations are, and by host, domain and domain suffix. Each level is
smoothed towards its parent, so a host with few pages backs off to its domain, and a domain to its suffix. The text
likelihood dominates for long texts, and the other signals dominate for very short ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import slices, segment_offsets
from tillstream.llm.corpus import (
    filter_by_keys,
    frugal_execution,
    let,
    row_key,
    select_text_columns,
    sanitize_text,
)
from tillstream.plans.scratch import Scratch, materialize
from tillstream.plans.skew import TableProfile, skew_join

UNDETERMINED = "und"

# Number of trigram hash buckets. Together with the language limit, this caps the model size at 64 MB.
BUCKETS = 1 << 16
MAX_LANGUAGES = 255

# Weight of the uniform component mixed into each distribution to avoid zero probabilities.
UNIFORM_WEIGHT = 0.01

# Prior probability that a declared language is correct.
DECLARED_ACCURACY_PRIOR = 0.9

# Matches a host's top-level domain, or a two-label suffix such as "co.uk".
_SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"


@dataclass(frozen=True)
class TextModel:
    """Log probabilities per language and trigram bucket. The last language is ``UNDETERMINED``, which is uniform."""

    languages: tuple[str, ...]
    log_chances: np.ndarray


def fit_text_model(labelled: DataFrame) -> TextModel:
    """Fit a trigram model on each ``text`` that has a ``lang``. With no labels, it always predicts undetermined."""
    train_df = labelled.select(
        primary_language("lang").alias("lang"), sanitize_text("text").alias("text")
    )
    train_df = train_df.filter(F.col("lang") != UNDETERMINED)
    languages = sorted(
        row.lang for row in train_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    partial_counts = train_df.mapInArrow(
        partial(_count_trigrams, languages), "cell bigint, count bigint"
    )
    with frugal_execution(labelled.sparkSession):
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
    counts = np.zeros((len(languages) + 1, BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    counts[-1], counts[:, 0] = 1, 0
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probs = np.log((1 - UNIFORM_WEIGHT) * probs + UNIFORM_WEIGHT / BUCKETS).astype(
        np.float32
    )
    log_probs[:, 0] = 0
    return TextModel((*languages, UNDETERMINED), log_probs)


def primary_language(tag: Column | str) -> Column:
    """Return the lowercase primary subtag (``de`` for ``DE-at``), or null if the value is not a language tag."""
    return F.nullif(
        F.regexp_extract(F.lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1), F.lit("")
    )


def declared_language(html: Column | str) -> Column:
    """Extract the language declared by the ``html`` element or a content-language ``meta`` element, if any."""
    patterns = (
        r"""(?i)<html\b[^>]{0,2000}?[\s:]lang\s*=\s*["']?([\w-]+)""",
        r"""(?i)<meta\b(?=[^>]{0,2000}?content-language)[^>]{0,2000}?\scontent\s*=\s*["']?([\w-]+)""",
    )
    return F.coalesce(
        *(primary_language(F.regexp_extract(html, pattern, 1)) for pattern in patterns)
    )


def extract_host(url: Column | str) -> Column:
    """Extract the host from a URL, with or without a scheme."""
    return F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    declared: Column | None = None,
    host: Column | None = None,
    min_confidence: float = 0.8,
    smoothing: float = 10.0,
) -> DataFrame:
    """Return each row's ``doc_id``, most likely ``language``, posterior ``confidence`` and ``accepted`` flag.

    ``text_language`` is the text-only prediction, and ``declared`` is the normalised language tag. Each level's prior
    has the weight of ``smoothing`` documents. A row is accepted if its language is determined with at least
    ``min_confidence``. Text that matches no known language is undetermined. Text that is null, empty or has no letters
    is undetermined with confidence 0. A null declaration or host is ignored. Ties go to the language that sorts first.
    Duplicate rows and rows with a null id are classified, and contribute to the priors, like any other row.
    """
    spark = docs.sparkSession
    n_classes = len(model.languages)
    null_string = F.lit(None).cast("string")
    language_codes = F.array(*map(F.lit, model.languages))
    input_df = select_text_columns(
        docs,
        primary_language(null_string if declared is None else declared).alias(
            "declared"
        ),
        F.rtrim(
            F.lower(sanitize_text(null_string if host is None else host)), F.lit(".")
        ).alias("host"),
    )
    schema = "doc_id bigint, declared string, host string, n_trigrams bigint, likelihood array<double>"
    scored = input_df.mapInArrow(
        partial(_text_likelihoods, spark.sparkContext.broadcast(model.log_chances)),
        schema,
    )
    text_probs = F.when(
        F.col("n_trigrams") > 0, _softmax(F.col("likelihood"))
    ).otherwise(F.lit([0.0] * n_classes))
    # Declared languages that are not in the model map to the last class (undetermined).
    declared_index = F.when(
        F.col("declared").isNotNull(),
        F.pmod(F.array_position(language_codes, F.col("declared")) - 1, n_classes),
    )

    with Scratch(spark, "languages") as scratch, frugal_execution(spark):
        evidence = scratch.keep(
            scored.withColumns(
                {"belief": text_probs, "said": declared_index.cast("int")}
            )
        )
        by_declaration = dict(
            evidence.groupBy("said").agg(_total("belief", n_classes)).collect()
        )
        global_counts = sum(map(np.array, by_declaration.values()), np.ones(n_classes))
        priors = scratch.keep(
            _host_priors(
                evidence,
                scratch,
                (global_counts / global_counts.sum()).tolist(),
                smoothing,
            )
        )

        joined = skew_join(evidence, priors, ["host"], "left", spread_by="doc_id")
        prior = _dirichlet_mean(
            F.col("in_host"), F.col("belief"), F.col("prior"), smoothing
        )
        prior = F.coalesce(prior, F.lit((global_counts / global_counts.sum()).tolist()))
        prior = F.transform(
            prior, lambda prob: (1 - UNIFORM_WEIGHT) * prob + UNIFORM_WEIGHT / n_classes
        )
        declared_likelihood = F.get(
            _declaration_likelihoods(by_declaration, n_classes, smoothing),
            F.col("said"),
        )
        context_scores = F.zip_with(
            prior,
            F.coalesce(declared_likelihood, F.lit([1.0] * n_classes)),
            lambda a, b: F.log(a * b),
        )
        posteriors = joined.withColumn(
            "fused",
            _softmax(F.zip_with("likelihood", context_scores, lambda a, b: a + b)),
        )

        def predict_language(probs_col: str) -> Column:
            best = F.get(
                language_codes,
                F.array_position(probs_col, F.array_max(probs_col)).cast("int") - 1,
            )
            return F.when(F.col("n_trigrams") > 0, best).otherwise(UNDETERMINED)

        predictions = posteriors.select(
            "doc_id",
            predict_language("fused").alias("language"),
            F.expr("if(n_trigrams > 0, array_max(fused), 0d) AS confidence"),
            predict_language("belief").alias("text_language"),
            "declared",
        )
        is_accepted = (F.col("language") != UNDETERMINED) & (
            F.col("confidence") >= min_confidence
        )
        return materialize(predictions, "languages").withColumn("accepted", is_accepted)


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    languages: Sequence[str] | None = None,
    declared: Column | None = None,
    host: Column | None = None,
) -> DataFrame:
    """Keep rows accepted as one of ``languages`` (default: any known language), classifying each by its own text."""
    metadata_cols = {
        name: column
        for name, column in (("declared", declared), ("host", host))
        if column is not None
    }
    keyed = docs.select(
        row_key().alias("doc_id"),
        "text",
        *(column.alias(name) for name, column in metadata_cols.items()),
    )
    predictions = identify_languages(
        keyed, model, **{name: F.col(name) for name in metadata_cols}
    )
    is_allowed = F.col("accepted") & F.col("language").isin(
        list(model.languages if languages is None else languages)
    )
    return filter_by_keys(
        docs, row_key(), predictions.filter(~is_allowed).select("doc_id"), "left_anti"
    )


def _host_priors(
    evidence: DataFrame, scratch: Scratch, global_prior: list[float], smoothing: float
) -> DataFrame:
    """Return each host's summed text posteriors and a leave-one-out ``prior`` from its domain and suffix."""
    n_classes = len(global_prior)
    hosts = (
        evidence.filter("host != ''")
        .groupBy("host")
        .agg(_total("belief", n_classes).alias("in_host"))
    )
    domain = F.regexp_extract("host", rf"(?:^|\.)([^.]+\.{_SUFFIX})", 1)
    levels = {
        "domain": F.coalesce(F.nullif(domain, F.lit("")), "host"),
        "suffix": F.regexp_extract("host", rf"\.({_SUFFIX})", 1),
    }
    joined = hosts = scratch.keep(hosts.withColumns(levels))
    profile = TableProfile(hosts)
    for level in levels:
        totals = hosts.groupBy(level).agg(
            _total("in_host", n_classes).alias(f"in_{level}")
        )
        joined = skew_join(joined, totals, [level], spread_by="host", profile=profile)
    suffix_prior = _dirichlet_mean(
        F.col("in_suffix"), F.col("in_domain"), F.lit(global_prior), smoothing
    )
    domain_prior = _dirichlet_mean(
        F.col("in_domain"), F.col("in_host"), suffix_prior, smoothing
    )
    return joined.select("host", "in_host", domain_prior.alias("prior"))


def _dirichlet_mean(
    counts: Column, child_counts: Column, prior: Column, prior_weight: float
) -> Column:
    """Compute the Dirichlet posterior mean, excluding ``child_counts`` to avoid double counting."""
    other_counts = F.zip_with(
        counts, child_counts, lambda total, child: F.greatest(total - child, F.lit(0.0))
    )
    return _normalise(
        F.zip_with(other_counts, prior, lambda count, prob: count + prior_weight * prob)
    )


def _declaration_likelihoods(
    by_declaration: dict[int | None, list[float]], n_classes: int, prior_weight: float
) -> Column:
    """Build the P(declared | language) matrix, with one row per declared language."""
    counts = prior_weight * (
        DECLARED_ACCURACY_PRIOR * np.eye(n_classes)
        + (1 - DECLARED_ACCURACY_PRIOR) / n_classes
    )
    for declared_index, soft_counts in by_declaration.items():
        if declared_index is not None:
            counts[declared_index] += soft_counts
    return F.from_json(
        F.lit(str((counts / counts.sum(axis=0)).tolist())), "array<array<double>>"
    )


def _total(array_col: str, size: int) -> Column:
    return F.array(*(F.sum(F.get(array_col, index)) for index in range(size)))


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: F.transform(values, lambda value: value / denominator),
        )

    return let(weights, divide_by_sum)


def _softmax(log_weights: Column) -> Column:
    def exponentiate(logits: Column) -> Column:
        return let(
            F.array_max(logits),
            lambda max_logit: F.transform(
                logits, lambda logit: F.exp(logit - max_logit)
            ),
        )

    return _normalise(let(log_weights, exponentiate))


def _hash_trigrams(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte (0 for non-letters) and each text's padded length."""
    encoded = pc.utf8_lower(strings).cast(pa.large_binary()).to_pylist()
    codes = np.frombuffer(b" " + b" ".join(encoded) + b"  ", np.uint8)
    letters = (
        codes * ((codes >= 0x80) | ((codes >= ord("a")) & (codes <= ord("z"))))
    ).astype(np.uint32)
    packed = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    buckets = np.maximum(packed * np.uint32(0x9E3779B1) >> 16, 1) * (letters[1:-1] > 0)
    return buckets.astype(np.intp), np.array([len(text) + 1 for text in encoded])


def _count_trigrams(
    languages: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(languages) * BUCKETS, np.int64)
    for batch in slices(batches):
        buckets, lengths = _hash_trigrams(batch["text"])
        language_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        counts += np.bincount(
            np.repeat(language_ids * BUCKETS, lengths) + buckets, minlength=len(counts)
        )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


def _text_likelihoods(
    model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        buckets, lengths = _hash_trigrams(batch["text"])
        starts = segment_offsets(lengths)
        # Divide by 3 because each letter appears in three trigrams but should count only once.
        sums = np.column_stack(
            [
                np.add.reduceat(row[buckets], starts, dtype=float) / 3
                for row in model.value
            ]
        )
        score_cols = {
            "n_trigrams": np.add.reduceat(buckets > 0, starts, dtype=np.int64),
            "likelihood": pa.ListArray.from_arrays(
                np.arange(len(sums) + 1) * sums.shape[1], sums.ravel()
            ),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "declared", "host")} | score_cols
        )
