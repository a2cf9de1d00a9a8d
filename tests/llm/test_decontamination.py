from __future__ import annotations

import re
from itertools import product

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    mutate_text,
    make_df,
    sort_rows,
    random_text,
    read_rows,
    uses_python_udf,
)
from tillstream.llm import queries
from tillstream.llm.decontamination import drop_contaminated, find_leaks

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{0} walks {2} {5} to school and {1} walks {3} {5}. If {0} walks there for {4} days, "
    "how many more {5} does {0} walk than {1}?"
)
ORIGINAL = QUESTION_TEMPLATE.format("Maria", "Tom", 5, 3, 20, "miles")
PASSAGE = random_text(1, 50)

CASES = {
    "verbatim": (ORIGINAL, True),
    "upper case": (ORIGINAL.upper(), True),
    "title case": (ORIGINAL.title(), True),
    "other punctuation": (ORIGINAL.lower().replace(" ", " |\n"), True),
    "new parameters": (
        QUESTION_TEMPLATE.format("Åsa", "Chidi", "1,200.5", "seven", 14, "km"),
        True,
    ),
    "two variants": (
        QUESTION_TEMPLATE.format("Al", "Bo", 1, 2, 3, "feet")
        + QUESTION_TEMPLATE.format("Cy", "Di", 4, 5, 6, "m"),
        True,
    ),
    "one word changed": (mutate_text(PASSAGE, 1, 0), True),
    "words inserted": (
        " ".join(w + " um" * (i % 9 == 8) for i, w in enumerate(PASSAGE.split())),
        True,
    ),
    "long excerpt": (" ".join(PASSAGE.split()[20:33]), True),
    "short item": ("Spell 81 backwards aloud.", True),
    "short excerpt": (" ".join(PASSAGE.split()[20:32]), False),
    "inconsistent slots": (
        "Ann walks 5 miles to school and Bob walks 3 liters. If Cid walks there for 9 days, "
        "how many more dollars does Dee walk than Eve?",
        False,
    ),
    "same numbers only": ("Maria paid Tom 5 dollars for 3 apples, 20 days ago.", False),
}


@pytest.mark.parametrize("broadcast_limit", [10**6, 0])
def test_classifies_injected_benchmark_variants(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(
        "tillstream.llm.decontamination.MAX_BROADCAST_WINDOWS", broadcast_limit
    )
    monkeypatch.setattr("tillstream.plans.sizes.NARROW_ABOVE_BYTES", 0)
    rows = [
        (i, f"{random_text(50 + i, 30)} {text} {random_text(90 + i, 30)}")
        for i, (text, _) in enumerate(CASES.values())
    ]
    benchmark = make_df(
        spark,
        enumerate([ORIGINAL, PASSAGE, "Spell 17 backwards aloud", "1 2 3 4 5 6 7"]),
        BENCHMARK_SCHEMA,
    )
    matches = {
        list(CASES)[row.doc_id]: row
        for row in find_leaks(make_df(spark, rows), benchmark).collect()
    }
    assert {name for name, row in matches.items() if row.is_leak} == {
        name for name, case in CASES.items() if case[1]
    }
    assert (
        matches["verbatim"].first_word,
        matches["verbatim"].coverage,
        matches["verbatim"].n_changed,
    ) == (30, 1, 0)
    assert (
        matches["new parameters"].n_changed,
        matches["new parameters"].consistency,
    ) == (11, 1)
    assert matches["inconsistent slots"].coverage == 1


@pytest.mark.parametrize("broadcast_limit", [10**6, 0])
def test_detects_copies_of_number_heavy_items(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(
        "tillstream.llm.decontamination.MAX_BROADCAST_WINDOWS", broadcast_limit
    )
    monkeypatch.setattr("tillstream.plans.sizes.NARROW_ABOVE_BYTES", 0)
    # The questions are synthetic.
    numbers = " ".join(str(number) for number in range(100, 113))
    median = "Find the median of 12, 7, 33, 41, 5, 18, 27, 9, 64, 50, 21, 3"
    convert = "Convert 5 miles to kilometers"
    texts = [
        median,
        convert.upper(),
        numbers,
        numbers.replace("1", "2"),
        "Convert 8 cups to liters",
    ]
    docs = make_df(
        spark,
        [
            (n, f"{random_text(n, 10)} {text} {random_text(9, 10)}")
            for n, text in enumerate(texts)
        ],
    )
    benchmark = make_df(
        spark,
        enumerate([median, convert, f"{random_text(20, 39)} {numbers}"]),
        BENCHMARK_SCHEMA,
    )
    matches_df = find_leaks(docs, benchmark).select(
        "doc_id", "item_id", "coverage", "verbatim_run", "is_leak"
    )
    assert sorted(matches_df.collect()) == [
        (0, 0, 1, 16, True),
        (1, 1, 1, 5, True),
        (2, 2, 0.25, 13, True),
    ]
    assert sorted(
        row.doc_id for row in drop_contaminated(docs, benchmark).collect()
    ) == [3, 4]


def test_repeated_clauses_are_scored_with_single_alignment(spark):
    # The questions are synthetic.
    question = "{} has {} apples, {} has {} apples, {} has {} apples. How many apples do they have in total?"
    rows = [
        (1, question.format("Joe", 4, "Sue", 6, "Max", 9)),
        (None, question.format("Joe", 4, "Sue", 6, "and Max", 9)),
        (3, question.format("Joe", 4, "Joe", 6, "Joe", 9)),
    ]
    matches_df = find_leaks(
        make_df(spark, rows),
        make_df(
            spark,
            [(1, question.format("Tom", 3, "Ann", 5, "Bob", 7))],
            BENCHMARK_SCHEMA,
        ),
    )
    matches_df = matches_df.select(
        "doc_id", "last_word", "coverage", "n_slots", "consistency", "is_leak"
    )
    expected = [
        (1, 19, 1, 6, 1, True),
        (None, 20, 1, 6, 1, True),
        (3, 19, 1, 6, 0.5, False),
    ]
    assert set(matches_df.collect()) == set(expected)


def test_competing_alignments_cause_no_false_positives_or_negatives(spark):
    def format_steps(*numbers):
        return " ".join(f"add {number} to it," for number in numbers)

    rows = [
        (1, format_steps(21, 22)),
        (
            2,
            f"{format_steps(21, 22, 23, 24, 25)} then {format_steps(21, 22, 23, 24, 25)}",
        ),
        (3, format_steps(2, 3, 4, 5, *range(30, 50))),
    ]
    benchmark = make_df(
        spark, [(1, format_steps(1, 2, 3, 4, 5, 1, 2, 3, 4, 5))], BENCHMARK_SCHEMA
    )
    fragment, interrupted, excerpt = sorted(
        find_leaks(make_df(spark, rows), benchmark).collect()
    )
    assert (fragment.coverage, fragment.is_leak) == (0.2, False)
    assert (interrupted.coverage, interrupted.consistency, interrupted.is_leak) == (
        1,
        1,
        True,
    )
    assert (excerpt.verbatim_run, excerpt.is_leak) == (17, True)


def test_common_phrases_generate_no_candidates_but_count_in_scoring(
    spark, monkeypatch, as_if_large
):
    common_phrase = "which of the following statements is not true of"
    preamble = random_text(2, 13)
    items = [f"{common_phrase} {random_text(100 + n, 9)}" for n in range(40)] + [
        f"{preamble} {random_text(n, 30)}" for n in range(3, 23)
    ]
    rows = [(n, f"{random_text(200 + n, 9)} {common_phrase} zzz") for n in range(40)]
    rows += [(n, f"{preamble} zzz") for n in range(40, 60)] + [
        (None, " ".join(items[8].split()[:11]))
    ]
    docs = make_df(spark, rows)
    benchmark = make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    matches = find_leaks(docs, benchmark).collect()
    expected = [(None, 8), *product(range(40, 60), repeat=2)]
    assert sort_rows(row[:2] for row in matches) == sort_rows(expected)

    monkeypatch.setattr("tillstream.llm.decontamination.STOCK_PLACES", 10**6)
    unpruned_matches = find_leaks(docs, benchmark).collect()
    assert len(unpruned_matches) == 41 * 40 + 20 * 20
    assert sort_rows(matches) == sort_rows(
        row for row in unpruned_matches if row.is_leak
    )


def test_locates_each_item_in_document_containing_entire_benchmark(spark, monkeypatch):
    monkeypatch.setattr("tillstream.llm.decontamination.STRETCH_WORDS", 7)
    items = [
        f"which of the following statements is not true of {random_text(seed, 9)}"
        for seed in range(60)
    ]
    matches_df = find_leaks(
        make_df(spark, [(1, " ".join(items))]),
        make_df(spark, enumerate(items), BENCHMARK_SCHEMA),
    )
    expected = [(item_id, 18 * item_id, 18, True) for item_id in range(60)]
    assert (
        sorted(
            matches_df.select(
                "item_id", "first_word", "verbatim_run", "is_leak"
            ).collect()
        )
        == expected
    )


def test_benchmark_leaks_query_matches_substring_search(spark, corpus_dir):
    docs, items = (
        {
            row[key]: f" {' '.join(re.findall(r'\w+', row['text'].lower()))} "
            for row in read_rows(corpus_dir, table)
        }
        for key, table in (("doc_id", "documents"), ("item_id", "benchmark"))
    )
    expected = [
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    ]
    leaks_df = queries.benchmark_leaks(spark, str(corpus_dir))
    assert expected and sort_rows(
        leaks_df.select("doc_id", "item_id").collect()
    ) == sort_rows(expected)
    assert not uses_python_udf(leaks_df)


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    leaked = [random_text(6, 40), random_text(7, 40)]
    benchmark = make_df(
        spark,
        [(1, leaked[0]), (1, leaked[0]), (None, leaked[1]), (2, None), (3, "")],
        BENCHMARK_SCHEMA,
    )
    matches_df = find_leaks(odd_docs, benchmark).select("doc_id", "item_id", "is_leak")
    assert sort_rows(matches_df.collect()) == [(6, 1, True), (None, None, True)]
    clean_df = drop_contaminated(odd_docs, benchmark)
    assert clean_df.columns == odd_docs.columns
    assert sort_rows(row[:2] for row in clean_df.collect()) == sort_rows(
        r for r in EDGE_CASE_ROWS if r[1] not in leaked
    )
    assert (
        find_leaks(no_docs, benchmark).collect()
        == find_leaks(odd_docs, benchmark.limit(0)).collect()
        == []
    )
