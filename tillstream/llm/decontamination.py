"""Detect benchmark contamination in documents, including items with changed numbers, names or units.

Items and documents are converted to templates, with a typed placeholder in each such slot. Sliding windows over the
templates are joined by hash, and the matches for one occurrence align the item's words with the document's. A
re-parameterised question has consistent substitutions: a name always maps to the same replacement. Text that is only
structurally similar does not.

Common phrases, such as "which of the following is true", occur in many items and documents. They are matched only
near another matching window of the same item, unless they alone could constitute a leak. This avoids a cross product
of items with documents, or with the questions on a page that contains an entire benchmark.

Uses only built-in Spark functions. The corpus is scanned once, and only candidate matching windows are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.corpus import (
    WORD_PATTERN,
    filter_by_keys,
    row_key,
    select_text_columns,
    sanitize_text,
)
from tillstream.plans.scratch import materialize
from tillstream.plans.sizes import prefilter_by_keys
from tillstream.plans.skew import skew_join

# Maximum number of benchmark window hashes to broadcast. Above this, a size-bounded Bloom filter is broadcast instead.
MAX_BROADCAST_WINDOWS = 2_000_000

# A window is a common phrase if it occurs more than this many times in both the benchmark and the corpus.
STOCK_PLACES = 16

# Size, in words, of the document position buckets used to look up common phrases.
STRETCH_WORDS = 1024

# English number words, units of measure (singular; a plural s is added), and pronouns that change with a name.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
UNIT_WORDS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram kilo ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon second
    minute hour day week month year cent dollar euro peso rupee degree watt volt joule calorie""".split()
UNIT_VARIANTS = """inch inches foot feet penny pence yen percent celsius fahrenheit mm cm m km ft yd mi mg g kg oz lb lbs
    ml l sec min h hr hrs mph kph kw kwh kb mb gb usd eur gbp""".split()
PRONOUNS = "he she him her his hers himself herself".split()

# Words that are capitalised only because they start a sentence.
SENTENCE_STARTERS = """a after an and at but by each every find for from how if in it of on the then there they this to what when
    where which who why with""".split()


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    An item is leaked if ``verbatim_words`` consecutive words match exactly, or if matching template windows of
    ``window`` words cover at least ``min_coverage`` of it with a slot consistency of at least ``min_consistency``.
    Up to ``max_drift`` words may be inserted or deleted between two windows. A window with fewer than
    ``min_literals`` non-placeholder words would match too many texts, so it must match verbatim. An item shorter
    than ``window`` is treated as a single window and must have more than ``min_literals`` words.
    """

    window: int = 6
    min_literals: int = 3
    min_coverage: float = 0.6
    min_consistency: float = 0.75
    verbatim_words: int = 13
    max_drift: int = 4


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the best match for each document and benchmark item (``item_id``, ``text``) that share a window.

    Each row has both IDs, the match's ``first_word`` and ``last_word`` in the document, its ``coverage`` of the item,
    its longest ``verbatim_run``, slot metrics (``n_slots``, ``n_changed``, ``consistency``) and an ``is_leak`` flag.
    Ties go to the earliest match. Case and punctuation are ignored.
    Pairs that share only common phrases are omitted, unless the item's common phrases could constitute a leak.
    Null and empty texts never match. Rows with the same ID, including null, count as one document or one item.
    """
    items = _with_templates(
        benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    )
    items = materialize(
        items.withColumn("item", F.xxhash64("item_id", "words", "named")), "benchmark"
    )
    item_windows = materialize(_item_windows(items, rule), "benchmark-windows")
    doc_windows = materialize(
        _doc_windows(docs, item_windows, rule), "document-windows"
    )
    diagonals = materialize(
        _group_by_diagonal(_match_windows(doc_windows, item_windows, rule), rule),
        "diagonals",
    )
    alignments = skew_join(
        materialize(_build_alignments(diagonals), "alignments"),
        items,
        ["item"],
        spread_by="doc_id",
    )

    rank_key = "struct(is_leak, coverage, -first_word, -last_word, verbatim_run, consistency, -n_changed, n_slots)"
    best_match_expr = f"max_by(struct(* EXCEPT (doc_id, item_id)), {rank_key}) AS best"
    best_matches = (
        _flag_leaks(alignments, rule)
        .groupBy("doc_id", "item_id")
        .agg(F.expr(best_match_expr))
    )
    return best_matches.select("doc_id", "item_id", "best.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows that leak a benchmark item. Each row is evaluated on its own text, regardless of its ID."""
    leaks = find_leaks(
        docs.select(row_key().alias("doc_id"), "text"), benchmark, rule
    ).filter("is_leak")
    return filter_by_keys(docs, row_key(), leaks.select("doc_id"), "left_anti")


def _with_templates(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its lowercased ``words`` and two template arrays of the same length.

    ``named`` has placeholders for numbers, units, pronouns and capitalised words. ``plain`` keeps the names, so
    it also matches copies with different casing.
    """
    units = [*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS), *UNIT_VARIANTS]

    def mask_by_type(word: Column) -> Column:
        # Digits sort before the colon, and letters after it.
        is_number = word < ":"
        return (
            F.when(~is_number & ~word.isin(*NUMBER_WORDS, *units, *PRONOUNS), word)
            .when(word.isin(units), "<unit>")
            .when(word.isin(PRONOUNS), "<pronoun>")
            .otherwise("<number>")
        )

    def mask_name(token: Column, pos: Column) -> Column:
        original = F.get("written", pos)
        is_capitalised = (
            (original != token)
            & ~token.startswith("<")
            & (original != F.upper(original))
        )
        return F.when(
            is_capitalised & ~token.isin(SENTENCE_STARTERS), "<name>"
        ).otherwise(token)

    return (
        df.withColumn("written", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .withColumn("words", F.transform("written", lambda word: F.lower(word)))
        .withColumn("plain", F.transform("words", mask_by_type))
        .withColumn("named", F.transform("plain", mask_name))
        .drop("text", "written")
    )


def _window_hash(column: str, width: int) -> Column:
    """Hash ``width`` tokens starting at ``at``. Out-of-bounds positions are null and do not affect the hash."""
    return F.xxhash64(*(F.get(column, F.col("at") + offset) for offset in range(width)))


def _item_windows(items: DataFrame, rule: LeakRule) -> DataFrame:
    sized = items.withColumn("width", F.least(F.size("words"), F.lit(rule.window)))
    starts = sized.filter(f"width > {rule.min_literals}").selectExpr(
        "*", "explode(sequence(0, size(words) - width)) at"
    )
    plain_hash, named_hash = [
        F.when(
            F.expr(
                f"size(filter(slice({col}, at + 1, width), token -> token NOT LIKE '<%')) >= {rule.min_literals}"
            ),
            _window_hash(col, rule.window),
        )
        for col in ("plain", "named")
    ]
    hashes = F.array(
        plain_hash.otherwise(_window_hash("words", rule.window)), named_hash
    )
    windows = F.explode(F.array_distinct(F.array_compact(hashes)))
    columns = (
        F.size("words").alias("item_words"),
        F.col("at").alias("item_at"),
        "width",
        windows.alias("window"),
    )
    return starts.select("item", *columns)


def _doc_windows(docs: DataFrame, item_windows: DataFrame, rule: LeakRule) -> DataFrame:
    """Return document windows that match an item, with their words in ``found``. May include false positives."""
    width_counts = dict(item_windows.groupBy("width").count().collect())
    # Use posexplode_outer so Spark does not recompute the templates to filter out empty arrays.
    exploded = _with_templates(select_text_columns(docs)).selectExpr(
        "*", "posexplode_outer(words) AS (at, word)"
    )
    hashes = []
    for width in sorted(width_counts) or [rule.window]:
        plain_hash, named_hash, literal_hash = (
            _window_hash(col, width) for col in ("plain", "named", "words")
        )
        # A window with no slots equals its template, so skip the literal hash to avoid double counting.
        hashes += [
            plain_hash,
            named_hash,
            F.when(literal_hash != plain_hash, literal_hash),
        ]
    windows = exploded.select(
        "doc_id", "at", "words", F.stack(F.lit(len(hashes)), *hashes).alias("window")
    )
    if sum(width_counts.values()) <= MAX_BROADCAST_WINDOWS:
        windows = windows.join(
            F.broadcast(item_windows.select("window")), "window", "left_semi"
        )
    else:
        windows = prefilter_by_keys(windows, item_windows.select("window"))
    return windows.selectExpr(
        "doc_id", "at", "window", f"slice(words, at + 1, {rule.window}) AS found"
    )


def _match_windows(
    doc_windows: DataFrame, item_windows: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return all matching windows for each document-item pair that could be a leak."""
    common_phrases = materialize(
        _ignorable_common_phrases(doc_windows, item_windows, rule), "stock-phrases"
    )
    if common_phrases.isEmpty():
        return skew_join(doc_windows, item_windows, ["window"], spread_by="doc_id")
    seed_windows = materialize(
        item_windows.join(common_phrases, ["item", "window"], "left_anti"),
        "telling-windows",
    )
    seed_matches = materialize(
        skew_join(doc_windows, seed_windows, ["window"], spread_by="doc_id"), "matches"
    )
    # Upper bound on the length of an occurrence, assuming maximum drift after every word.
    span = f"item_words * {rule.max_drift + 1}L"
    bucket_expr = f"explode(sequence(greatest(at - {span}, 0) DIV {STRETCH_WORDS}, (at + {span}) DIV {STRETCH_WORDS}))"
    buckets = seed_matches.selectExpr(
        "doc_id", "item", f"{bucket_expr} AS stretch"
    ).distinct()
    candidates = skew_join(buckets, common_phrases, ["item"], spread_by="doc_id")
    join_cond = f"wanted.doc_id <=> seen.doc_id AND wanted.window = seen.window AND stretch = at DIV {STRETCH_WORDS}"
    phrase_matches = candidates.alias("wanted").join(
        doc_windows.alias("seen"), F.expr(join_cond)
    )
    return seed_matches.unionByName(
        phrase_matches.select("wanted.*", "at", "found").drop("stretch")
    )


def _ignorable_common_phrases(
    doc_windows: DataFrame, item_windows: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return each item's common phrases if together they fall below both the coverage and verbatim thresholds."""
    common_in_docs, common_in_items = (
        windows.groupBy("window")
        .count()
        .filter(F.col("count") > STOCK_PLACES)
        .select("window")
        for windows in (doc_windows, item_windows)
    )
    common_phrases = item_windows.join(
        common_in_items.join(common_in_docs, "window"), "window", "left_semi"
    )
    positions = "array_sort(array_distinct(flatten(collect_list(sequence(item_at, item_at + width - 1))))) AS places"
    item_coverage = common_phrases.groupBy("item", "item_words").agg(F.expr(positions))
    below_min_coverage = F.size("places") / F.col("item_words") < rule.min_coverage
    below_min_run = F.expr(_longest_run("places")) < rule.verbatim_words
    return common_phrases.join(
        item_coverage.filter(below_min_coverage & below_min_run), "item", "left_semi"
    )


def _longest_run(array_expr: str) -> str:
    """Build a SQL expression for the length of the longest run of consecutive integers in an ascending array."""
    return f"""aggregate({array_expr}, struct(0 AS start, -2 AS last, 0 AS longest),
        (run, place) -> if(place = run.last + 1,
            struct(run.start AS start, place AS last, greatest(run.longest, place - run.start + 1) AS longest),
            struct(place AS start, place AS last, greatest(run.longest, 1) AS longest)),
        run -> run.longest)"""


def _group_by_diagonal(matches: DataFrame, rule: LeakRule) -> DataFrame:
    """Collect (item position, document word) ``pairs`` per diagonal. Nearby diagonals share an ``occurrence``."""
    pairs_expr = "transform(slice(found, 1, width), (word, step) -> struct(item_at + step AS place, word)) AS pairs"
    window_spec = "OVER (PARTITION BY doc_id, item ORDER BY diagonal)"
    return (
        matches.selectExpr("doc_id", "item", "at - item_at AS diagonal", pairs_expr)
        .groupBy("doc_id", "item", "diagonal")
        .agg(F.expr("array_sort(array_distinct(flatten(collect_set(pairs)))) AS pairs"))
        .selectExpr(
            "*", f"diagonal - lag(diagonal) {window_spec} > {rule.max_drift} AS is_new"
        )
        .selectExpr(
            "* EXCEPT (is_new)", f"count_if(is_new) {window_spec} AS occurrence"
        )
    )


def _build_alignments(diagonals: DataFrame) -> DataFrame:
    """Build candidate item-to-document alignments, each with one word per item position in ``pairs``.

    Each diagonal is also a candidate on its own, so a neighbour with higher coverage cannot mask a leak on it.
    """
    single_alignments = diagonals.selectExpr(
        "doc_id",
        "item",
        "CAST(array_min(pairs.place) + diagonal AS bigint) AS first_word",
        "CAST(array_max(pairs.place) + diagonal AS bigint) AS last_word",
        "pairs",
    )
    exploded_pairs = diagonals.selectExpr("* EXCEPT (pairs)", "inline(pairs)").alias(
        "filling"
    )
    join_cond = " AND ".join(
        f"filling.{key} <=> chosen.{key}"
        for key in ("doc_id", "item", "diagonal", "place")
    )
    merged_alignments = (
        exploded_pairs.join(
            _merge_diagonals(diagonals).alias("chosen"), F.expr(join_cond), "left_semi"
        )
        .groupBy("doc_id", "item", "occurrence")
        .agg(
            F.expr("CAST(min(place + diagonal) AS bigint) AS first_word"),
            F.expr("CAST(max(place + diagonal) AS bigint) AS last_word"),
            F.expr("array_sort(collect_list(struct(place, word))) AS pairs"),
        )
    )
    return single_alignments.unionByName(merged_alignments.drop("occurrence"))


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Select one ``diagonal`` per item position (``place``) for occurrences that span multiple diagonals.

    The diagonal with the highest coverage takes priority. The others only fill gaps and must preserve word order, so
    no document word is counted twice. A list matches itself shifted in either direction, so ties go to the middle.
    """

    def rank_diagonals(reference_col: str) -> str:
        return f"""array_sort(transform(lines, line -> struct(
            -size(line.places) AS rank, abs(line.diagonal - {reference_col}) AS away, line.diagonal AS diagonal,
            line.places AS places)))"""

    preserves_order = "sign(place - old.place) * sign(place + next.diagonal - old.place - old.diagonal) > 0"
    merge_expr = f"""aggregate({rank_diagonals("best")}, CAST(array() AS array<struct<place int, diagonal int>>),
        (taken, next) -> concat(taken, transform(
            filter(next.places, place -> forall(taken, old -> {preserves_order})),
            place -> struct(place AS place, next.diagonal AS diagonal))))"""
    merged_positions = (
        diagonals.groupBy("doc_id", "item", "occurrence")
        .agg(
            F.expr("collect_list(struct(diagonal, pairs.place AS places)) AS lines"),
            F.expr("(min(diagonal) + max(diagonal)) / 2 AS middle"),
        )
        .filter("size(lines) > 1")
        .withColumn("best", F.expr(f"{rank_diagonals('middle')}[0].diagonal"))
        .selectExpr("doc_id", "item", f"inline({merge_expr})")
    )
    return materialize(merged_positions, "spliced-places")


def _flag_leaks(alignments: DataFrame, rule: LeakRule) -> DataFrame:
    slots_expr = """filter(
        transform(pairs, pair -> struct(named[pair.place] AS kind, words[pair.place] AS old, pair.word AS new)),
        slot -> slot.kind IN ('<number>', '<name>', '<unit>'))"""
    # Substitutions conflict if one value maps to two replacements, or two names map to the same replacement.
    conflict = "a.kind = b.kind AND if(a.old = b.old, a.new != b.new, a.new = b.new AND a.kind = '<name>')"
    verbatim_positions = "transform(filter(pairs, pair -> pair.word = words[pair.place]), pair -> pair.place)"
    metrics = alignments.withColumn("slots", F.expr(slots_expr)).selectExpr(
        "doc_id",
        "item_id",
        "first_word",
        "last_word",
        "size(array_distinct(pairs.place)) / size(words) AS coverage",
        f"{_longest_run(verbatim_positions)} AS verbatim_run",
        "size(slots) AS n_slots",
        "size(filter(slots, slot -> slot.old != slot.new)) AS n_changed",
        f"1 - size(filter(slots, a -> exists(slots, b -> {conflict}))) / greatest(size(slots), 1) AS consistency",
    )
    is_variant = (F.col("coverage") >= rule.min_coverage) & (
        F.col("consistency") >= rule.min_consistency
    )
    return metrics.withColumn(
        "is_leak", is_variant | (F.col("verbatim_run") >= rule.verbatim_words)
    )
