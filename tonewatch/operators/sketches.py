"""Approximate aggregations using bounded-size sketches that can be merged across tasks and years."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.articles import to_utc_date
from tonewatch.operators.aliases import vendor_aliases
from tonewatch.operators.matching import count_matching_records
from tonewatch.rules import Rules

# 2**14 HyperLogLog registers: a standard error below 1%, in at most 16 KiB.
SKETCH_PRECISION = 14

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def build_yearly_sketches(articles: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return the record count and HyperLogLog sketches of URLs and outlets per vendor and load year."""
    # Sketches only need hashes, so hash before the join to avoid shuffling long strings.
    hashed = articles.select(
        "persons",
        "organizations",
        F.year(to_utc_date("partition_time")).alias("load_year"),
        F.xxhash64("document_identifier").alias("url"),
        F.when(F.col("source_name").isNotNull(), F.xxhash64("source_name")).alias(
            "outlet"
        ),
    )
    return (
        count_matching_records(
            hashed, vendor_aliases(vendors), "load_year", "url", "outlet"
        )
        .groupBy("vendor_id", "load_year")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.hll_sketch_agg("url", SKETCH_PRECISION).alias("urls"),
            F.hll_sketch_agg("outlet", SKETCH_PRECISION).alias("outlets"),
        )
    )


def merge_yearly_sketches(sketches: DataFrame) -> DataFrame:
    """Merge any ``build_yearly_sketches`` rows into vendor totals; a value seen in several years counts once."""
    return sketches.groupBy("vendor_id").agg(
        F.sum("n_records").alias("n_records"),
        F.hll_sketch_estimate(F.hll_union_agg("urls")).alias("est_urls"),
        F.hll_sketch_estimate(F.hll_union_agg("outlets")).alias("est_outlets"),
    )


def tone_quantiles(articles: DataFrame, rules: Rules) -> DataFrame:
    """Return counts of scored and negative records and approximate tone quantiles per outlet."""
    quantiles = F.percentile_approx("tone", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        articles.filter(F.col("tone").isNotNull())
        .groupBy("source_name")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.col("tone") < rules.threshold).alias("n_negative"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
