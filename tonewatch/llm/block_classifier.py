"""A logistic regression classifier for page blocks, weakly supervised by HTML markup.

There are no manual labels, but many pages wrap their content in ``<article>`` or ``<main>``. The classifier is
trained on those pages and applied to the whole crawl. Because they may all come from a few templates, the weights
are regularized toward a prior that suits most layouts.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.llm.html_blocks import Block, Page
from tonewatch.llm.page_layout import CLEAR_HINT, PageLayout
from tonewatch.llm.words import text_or_empty
from tonewatch.session import get_parallelism
from tonewatch.sources.scratch import staged

# Training quantizes fractional features to this many steps, which bounds the number of distinct examples.
GRID_STEPS = 16
NEWTON_STEPS = 30
MAX_CONTENT_LINK_SHARE = 0.5
# Down-weight links within sentences of the main content, which are more often citations than navigation.
CITATION_WEIGHT = 0.5

_ARTICLE_TAG = r"(?i)<(?:article|main)[\s>]"


class BlockFeatures(NamedTuple):
    """A block's feature values, each in [0, 1], or the weights of those features in the content log-odds."""

    bias: float
    length: float
    sentence: float
    links: float
    headline: float
    in_core: float
    like_core: float
    notice: float
    in_article: float
    furniture: float
    hint: float


PRIOR_WEIGHTS = BlockFeatures(
    bias=-3.0,
    length=2.0,
    sentence=0.5,
    links=-6.5,
    headline=3.5,
    in_core=4.0,
    like_core=2.7,
    notice=-4.5,
    in_article=0.75,
    furniture=-12.0,
    hint=-11.0,
)
# Labels are derived from these features, so their weights are frozen to avoid label leakage.
_LABELLING_FEATURES = ("in_article", "furniture", "hint")


def extract_block_features(block: Block, layout: PageLayout) -> BlockFeatures:
    is_headline = block.element is layout.headline
    in_core = block.element in layout.core
    is_sentence = block.text[-1] in ".!?。！？"
    is_prose = (
        in_core and is_sentence and block.element.tag == "p" and block.link_share < 1
    )
    length = min(math.log2(1 + len(block.text) / 50) / 4, 1)
    return BlockFeatures(
        bias=1,
        length=length,
        sentence=is_sentence,
        links=(
            0
            if is_headline and in_core
            else block.link_share * (CITATION_WEIGHT if is_prose else 1)
        ),
        headline=is_headline,
        in_core=in_core,
        like_core=block.element in layout.like_core,
        notice=(1 - length) * (block.element in layout.notices),
        in_article=block.element in layout.articles,
        furniture=block.element in layout.furniture,
        hint=layout.hints[block.element],
    )


def log_odds(features: BlockFeatures, weights: BlockFeatures) -> float:
    return sum(map(mul, features, weights))


def _extract_training_examples(html: str) -> Iterator[tuple[tuple[int, ...], bool]]:
    """Yield quantized features and a content label per block. Pages without article markup yield nothing."""
    page = Page(html)
    layout = PageLayout(page)
    blocks = [extract_block_features(block, layout) for block in page.blocks]
    if any(block.in_article and block.in_core for block in blocks):
        for block in blocks:
            is_excluded = (
                block.furniture
                or block.hint >= CLEAR_HINT
                or block.links > MAX_CONTENT_LINK_SHARE
            )
            # Teasers and comments also use article tags, so markup outside the main content is not a reliable label.
            if is_excluded or block.headline or block.in_article == block.in_core:
                is_content = (block.in_article or block.headline) and not is_excluded
                yield tuple(round(value * GRID_STEPS) for value in block), is_content


@dataclass(frozen=True)
class BlockTrainer:
    """Fits the weights on a sample of up to ``max_pages`` distinct pages with an article tag, chosen by lowest hash.

    Minimizes the mean log loss plus an L2 term: ``penalty`` / 2 times the squared distance from ``prior``.
    """

    max_pages: int = 2000
    penalty: float = 0.1
    prior: BlockFeatures = PRIOR_WEIGHTS

    def fit(self, pages_df: DataFrame, html_col: str = "html") -> BlockFeatures:
        """Return the fitted weights, or the prior if no page has article markup.

        Only the counts of distinct examples are collected to the driver. Null and empty pages are ignored,
        duplicate pages count once, and no page is truncated. The result does not depend on row order or
        partitioning, and only ``html_col`` is read.
        """

        def count_examples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = Counter(
                example
                for batch in batches
                for html in batch["html"]
                for example in _extract_training_examples(html.as_py())
            )
            row_type = pa.struct(
                {"steps": pa.list_(pa.int32()), "label": pa.bool_(), "n": pa.int64()}
            )
            yield pa.RecordBatch.from_struct_array(
                pa.array([(*example, n) for example, n in counts.items()], row_type)
            )

        html = text_or_empty(html_col)
        hashed_df = pages_df.select(F.xxhash64(html).alias("draw"), html.alias("html"))
        article_hashes_df = (
            hashed_df.filter(F.col("html").rlike(_ARTICLE_TAG))
            .select("draw")
            .distinct()
        )
        with staged(
            article_hashes_df.orderBy("draw").limit(self.max_pages)
        ) as sampled_hashes_df:
            sample_df = hashed_df.join(
                F.broadcast(sampled_hashes_df), "draw", "left_semi"
            ).distinct()
            repartitioned_df = sample_df.repartition(
                get_parallelism(pages_df.sparkSession), "draw"
            )
            counts_df = repartitioned_df.mapInArrow(
                count_examples, "steps array<int>, label boolean, n bigint"
            )
            example_counts = sorted(
                counts_df.groupBy("steps", "label").sum("n").collect()
            )
        if not example_counts:
            return self.prior
        quantized_features, labels, frequencies = map(np.array, zip(*example_counts))
        return self._solve(
            quantized_features / GRID_STEPS, labels, frequencies / frequencies.sum()
        )

    def _solve(
        self, features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> BlockFeatures:
        is_trainable = ~np.isin(BlockFeatures._fields, _LABELLING_FEATURES)
        prior = np.array(self.prior, float)
        weights = np.array(self.prior, float)
        x = features[:, is_trainable]
        for _ in range(NEWTON_STEPS):
            probs = np.exp(-np.logaddexp(0, -features @ weights))
            gradient = (
                x.T @ (sample_weights * (probs - labels))
                + self.penalty * (weights - prior)[is_trainable]
            )
            hessian = (
                x.T * sample_weights * probs * (1 - probs)
            ) @ x + self.penalty * np.eye(is_trainable.sum())
            weights[is_trainable] -= np.clip(np.linalg.solve(hessian, gradient), -1, 1)
        return BlockFeatures(*weights.tolist())
