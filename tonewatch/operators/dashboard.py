"""Dashboard datasets: the flattened news export and precomputed aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.articles import published_at, to_utc_date
from tonewatch.functions.text import fingerprint
from tonewatch.sources.csv_files import read_csv
from tonewatch.sources.schemas import get_column_names
from tonewatch.sources.scratch import materialize
from tonewatch.sources.tables import TableStore

REPORT_SCHEMA = (
    "vendor_id string, sid string, article_date bigint, document_identifier string, title string, lang string, "
    "persons string, tone double, vendor_names string"
)


def flatten_report(news: DataFrame) -> DataFrame:
    """Select the ``REPORT_SCHEMA`` columns, joining the aliases into a comma-separated string."""
    return news.withColumn("vendor_names", F.array_join("vendor_names", ", ")).select(
        *get_column_names(REPORT_SCHEMA)
    )


def export_report(news: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the store's CSV export and read it back. A missing title or language is '', as in ``news``."""
    path = store.export("news_report", flatten_report(news))
    return read_csv(store.spark, path, REPORT_SCHEMA).fillna("", ["title", "lang"])


def news_cube(news: DataFrame) -> DataFrame:
    """Cube the news by source system, year and language. ``rolled_up`` is a bitmask of the omitted dimensions.

    Sums, distinct vendors and distinct URLs are each pre-aggregated by the three dimensions, then cubed separately.
    """
    dimensions = ["sid", "article_year", "lang"]
    derived_cols = {
        "article_year": F.year(to_utc_date(published_at())),
        "article": fingerprint("document_identifier"),
    }
    facts = materialize(
        news.withColumns(derived_cols).select(
            *dimensions, "vendor_id", "article", "tone"
        )
    )

    def build_cube(df: DataFrame, **measures: Column) -> DataFrame:
        agg_exprs = (expr.alias(name) for name, expr in measures.items())
        return df.cube(*dimensions).agg(
            F.grouping_id().cast("int").alias("rolled_up"), *agg_exprs
        )

    subtotals = facts.groupBy(*dimensions).agg(
        F.count("*").alias("n"), F.sum("tone").alias("sum"), F.min("tone").alias("min")
    )
    cubes = build_cube(
        subtotals,
        n_rows=F.sum("n"),
        avg_tone=F.sum("sum") / F.sum("n"),
        min_tone=F.min("min"),
    )
    for name, column in (("n_vendors", "vendor_id"), ("n_articles", "article")):
        counts = build_cube(
            facts.select(*dimensions, column).distinct(),
            **{name: F.count_distinct(column)}
        )
        cubes = cubes.unionByName(counts, allowMissingColumns=True)
    measure_names = ("n_rows", "n_vendors", "n_articles", "avg_tone", "min_tone")
    return cubes.groupBy("rolled_up", *dimensions).agg(
        *(F.max(name).alias(name) for name in measure_names)
    )


def language_breakdown(titled_hits: DataFrame) -> DataFrame:
    """Aggregate hits by vendor and uppercased language, flagging vendors that an English-only search would find."""
    per_language = materialize(
        titled_hits.groupBy("vendor_id", F.upper("lang").alias("lang")).agg(
            F.count("*").alias("n_articles"), F.avg("tone").alias("avg_tone")
        )
    )
    per_vendor = per_language.groupBy("vendor_id").agg(
        F.sum("n_articles").alias("total"),
        F.bool_or(F.col("lang") == "ENGLISH").alias("has_english"),
    )
    share = (F.col("n_articles") / F.col("total")).alias("vendor_share")
    return per_language.join(per_vendor, "vendor_id").select(
        *per_language.columns, share, "has_english"
    )
