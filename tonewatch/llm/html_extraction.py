"""Extract the main text of web pages by minimum-cut labelling of their blocks.

A linear classifier scores each block's log-odds of being content, which sets its source or sink capacity. Adjacent
and sibling blocks are connected by smoothness edges whose capacity decreases with tree distance. The minimum cut lets
neighbouring blocks override low-confidence predictions while preserving high-confidence ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.block_classifier import (
    PRIOR_WEIGHTS,
    BlockFeatures,
    extract_block_features,
    log_odds,
)
from tonewatch.llm.html_blocks import Page
from tonewatch.llm.min_cut import solve_min_cut
from tonewatch.llm.page_layout import PageLayout
from tonewatch.llm.words import text_or_empty

# Log-odds are scaled to integer capacities so that the max-flow computation is exact.
CAPACITY_SCALE = 100


@dataclass(frozen=True)
class BlockModel:
    """Classifier ``weights``, fitted by ``BlockTrainer``, and cut penalties for adjacent and sibling blocks."""

    weights: BlockFeatures = PRIOR_WEIGHTS
    adjacency: float = 1.5
    siblings: float = 0.25


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    output_col: str = "text",
    model: BlockModel = BlockModel(),
) -> DataFrame:
    """Add each page's article text, excluding menus, headers, footers, ads, forms and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines;
    ``<br>`` ends a block. A page that is null or has no content yields an empty string. Each page is processed
    independently and in full, so there is no shuffle and duplicate rows are preserved.
    An existing ``output_col`` is replaced and other columns pass through. Empty input produces empty output.
    """

    @F.arrow_udf("string")
    def extract_main_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py(), model) for html in html_batch),
            pa.string(),
            size=len(html_batch),
        )

    return pages.withColumn(output_col, extract_main_text_udf(text_or_empty(html_col)))


def main_text(html: str, model: BlockModel = BlockModel()) -> str:
    page = Page(html)
    layout = PageLayout(page)
    content_scores = [
        round(
            CAPACITY_SCALE
            * log_odds(extract_block_features(block, layout), model.weights)
        )
        for block in page.blocks
    ]
    labels = solve_min_cut(content_scores, _build_smoothness_edges(layout, model))
    return "\n".join(
        block.text for block, is_content in zip(page.blocks, labels) if is_content
    )


def _build_smoothness_edges(
    layout: PageLayout, model: BlockModel
) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges between adjacent and sibling blocks.

    Obvious boilerplate, such as an ad, carries no signal about its neighbours, so it is skipped and the blocks on
    either side are connected directly.
    """
    previous_index = None
    tree_distance = 0
    last_child_by_parent = {}
    for index, block in enumerate(layout.page.blocks):
        tree_distance = max(tree_distance, block.steps)
        if block.element in layout.furniture or layout.hints[block.element] == 1:
            continue
        if previous_index is not None:
            yield previous_index, index, round(
                CAPACITY_SCALE * model.adjacency * 2 / max(tree_distance, 2)
            )
        sibling_index = last_child_by_parent.get(block.element.parent, previous_index)
        if sibling_index != previous_index:
            yield sibling_index, index, round(CAPACITY_SCALE * model.siblings)
        previous_index, tree_distance, last_child_by_parent[block.element.parent] = (
            index,
            0,
            index,
        )
