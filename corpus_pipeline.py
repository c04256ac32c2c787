"""Training corpus pipeline: filter, deduplicate, mix and pack raw documents into sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns, regardless of their names. Null text is treated as empty, all other columns are
nullable, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.llm import jobs
from tonewatch.sources.scratch import IterationCheckpointer, releasing_scratch


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty documents and those rejected by a classifier trained on ``labels``. Does not deduplicate."""
    return docs.filter(
        jobs.fit_quality_model(docs, sf_dir).score() >= jobs.QUALITY_THRESHOLD
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return jobs.EXACT_DEDUP.drop(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by similar SimHash fingerprints and keep the row with the smallest id in each cluster."""
    return jobs.NEAR_DEDUP.drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its word budget. A document sampled twice appears twice with its original id."""
    return jobs.MIXER.mix(
        docs, length_col="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into sequences. Two copies of a chunk are never assigned to the same sequence."""
    return jobs.build_packing_layout(docs, packer=jobs.MIX_PACKER)


STAGES = [
    ("quality_classifier", keep_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping only the latest Parquet checkpoint in shared scratch storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with releasing_scratch():
            docs = checkpointer.take(stage(spark, docs, sf_dir))
    return docs
