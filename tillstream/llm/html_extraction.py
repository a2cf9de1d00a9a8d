"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier gives each block its log odds of being content, which set the capacity of its edge from the
source or to the sink. Adjacent blocks and DOM siblings are connected by edges that penalise differing labels. Solving
for maximum flow then gives the optimal labels for the whole page, so a one-word paragraph inside an article is kept
and an isolated sentence inside a menu is dropped. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import slices
from tillstream.llm.corpus import sanitize_text
from tillstream.llm.html_blocks import HEADINGS, Block, parse_page
from tillstream.llm.min_cut import solve_min_cut
from tillstream.llm.page_layout import Zone, assign_zones

# Log-odds offset added to a block for its layout zone.
ZONE_LOG_ODDS = {
    Zone.ARTICLE: 5.0,
    Zone.LIKELY: 4.0,
    Zone.OUTSIDE: -4.0,
    Zone.FURNITURE: -16.0,
}

# Cap on the log odds from block features, which cannot distinguish user comments from article text.
MAX_FEATURE_LOG_ODDS = 3.5

# The cost, in log odds, of labelling two blocks differently.
NEIGHBOUR_COST = 0.25
SIBLING_COST = 0.5
SIMILAR_SIBLING_COST = 1.5

# Fixed-point scale for converting log odds to integer capacities.
_SCALE = 100

_NOTICE = re.compile(
    r"©|cookie|copyright|privacy|subscribe|newsletter|advertis|sponsor|sign (?:in|up)|log ?in\b"
)


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic classifier over block features. The default weights are the prior for ``fit_block_classifier``.

    The features, in order, are: intercept, log2 of the text length, link density in quarters, ends with sentence
    punctuation, is a paragraph, is a heading, and is a short text containing legal or sign-up keywords.
    """

    weights: tuple[float, ...] = (-3.0, 0.4, -1.5, 0.5, 1.5, 1.5, -2.0)

    def odds(self, block: Block) -> float:
        return min(
            sum(map(mul, self.weights, _block_features(block))), MAX_FEATURE_LOG_ODDS
        )


def fit_block_classifier(
    pages: DataFrame, sample_pages: int = 2000, max_total_weight: float = 20.0
) -> BlockClassifier:
    """Fit the classifier on pages whose markup distinguishes article content from boilerplate.

    About ``sample_pages`` pages are sampled by hash and labelled. Their blocks are counted per feature combination
    (there are fewer than 3,000), and only those counts are collected to the driver. Pages from the same site are
    correlated, so the sample's weight against the prior is capped at ``max_total_weight`` blocks. Returns the prior if
    no blocks are labelled.
    """
    is_sampled = (
        F.pmod(F.xxhash64("url", "html"), F.lit(max(pages.count(), 1))) < sample_pages
    )
    sample = pages.filter(is_sampled).select(sanitize_text("html").alias("html"))
    labelled = sample.mapInArrow(
        _extract_training_blocks, "features array<bigint>, is_content boolean"
    )
    feature_counts = sorted(
        labelled.groupBy("features", "is_content").count().collect()
    )
    if not feature_counts:
        return BlockClassifier()

    features, labels, counts = (
        np.array(column, float) for column in zip(*feature_counts)
    )
    counts *= min(max_total_weight / counts.sum(), 1.0)
    weights = prior = np.array(BlockClassifier().weights)
    # Use an upper bound on the Hessian so that Newton steps cannot overshoot.
    hessian_bound = features.T @ (features * counts[:, None]) / 4 + np.eye(len(prior))
    for _ in range(200):
        errors = labels - 1 / (1 + np.exp(-features @ weights))
        weights = weights + np.linalg.solve(
            hessian_bound, features.T @ (counts * errors) - (weights - prior)
        )
    return BlockClassifier(tuple(weights.round(3).tolist()))


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Replace ``html`` with the main ``text``, the total block count ``n_blocks`` and the content count ``n_kept``.

    Content blocks are joined with newlines in page order; a block whose two labels tie on cost is dropped. Null, empty
    or text-free HTML yields an empty string, and truncated HTML yields the text available. All rows are preserved,
    including duplicates. Other columns pass through, unless they share a name with one of the three output columns.
    """
    passthrough_df = pages.drop("html", "text", "n_blocks", "n_kept")
    passthrough_struct = F.struct(
        F.lit(0).alias("html"), *(pages[f"`{name}`"] for name in passthrough_df.columns)
    )
    input_df = pages.select(
        passthrough_struct.alias("row"), sanitize_text("html").alias("html")
    )
    schema = input_df.selectExpr(
        "row", "html AS text", "0L AS n_blocks", "0L AS n_kept"
    ).schema
    extracted = input_df.mapInArrow(partial(_extract_text_batches, classifier), schema)
    return extracted.select("row.*", "text", "n_blocks", "n_kept").drop("html")


def label_blocks(
    html: str, classifier: BlockClassifier = BlockClassifier()
) -> list[tuple[str, bool]]:
    """Return ``(text, is_content)`` for each block of a page."""
    blocks, elements = parse_page(html)
    logits = [
        classifier.odds(block) + ZONE_LOG_ODDS[zone]
        for block, zone in zip(blocks, assign_zones(blocks, elements))
    ]
    edges = ((u, v, round(cost * _SCALE)) for u, v, cost in _block_edges(blocks))
    return list(
        zip(
            (block.text for block in blocks),
            solve_min_cut([round(x * _SCALE) for x in logits], edges),
        )
    )


def _block_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges linking each block to the previous block and to its previous sibling, adjacent or not.

    Siblings with the same tag and names get a higher cost.
    """
    last_child = {}
    for index, block in enumerate(blocks):
        element = block.holder
        if index:
            yield index - 1, index, NEIGHBOUR_COST
        if (sibling_index := last_child.get(element.parent)) is not None:
            sibling = blocks[sibling_index].holder
            is_similar = (sibling.tag, sibling.names) == (element.tag, element.names)
            yield sibling_index, index, (
                SIMILAR_SIBLING_COST if is_similar else SIBLING_COST
            )
        last_child[element.parent] = index


def _block_features(block: Block) -> tuple[int, ...]:
    text, tag = block.text, block.holder.tag
    return (
        1,
        len(text).bit_length(),
        round(4 * block.link_share),
        int(text[-1] in '.!?…。"”'),
        int(tag in ("p", "pre", "blockquote")),
        int(tag in HEADINGS),
        int(len(text) < 300 and _NOTICE.search(text.lower()) is not None),
    )


def _extract_training_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        labelled = [
            {"features": _block_features(block), "is_content": zone is Zone.ARTICLE}
            for blocks, elements in map(parse_page, batch["html"].to_pylist())
            for block, zone in zip(blocks, assign_zones(blocks, elements))
            if zone in (Zone.ARTICLE, Zone.FURNITURE)
        ]
        if labelled:
            yield pa.RecordBatch.from_pylist(labelled)


def _extract_text_batches(
    classifier: BlockClassifier, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        pages = [label_blocks(html, classifier) for html in batch["html"].to_pylist()]
        content = [
            [text for text, is_content in blocks if is_content] for blocks in pages
        ]
        yield pa.record_batch(
            {
                "row": batch["row"],
                "text": ["\n".join(blocks) for blocks in content],
                "n_blocks": [len(blocks) for blocks in pages],
                "n_kept": [len(blocks) for blocks in content],
            }
        )
