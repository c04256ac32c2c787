"""Graph analysis jobs for vendor relationships."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.operators import network
from tonewatch.plans.shared import JobData, Stored
from tonewatch.rules import Rules


def vendor_alias_groups(
    spark: SparkSession, data_dir: str, stored: Stored = Stored()
) -> DataFrame:
    """Group vendor rows into parties: connected components linked by shared vendor IDs or aliases."""
    return network.alias_groups(JobData(spark, data_dir, stored=stored).vendors)


def party_risk_scores(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Score risk per party, so it is not split across vendor IDs and former names or dropped when the ID is null."""
    data = JobData(spark, data_dir, rules, stored)
    return network.party_risk(data.negative_news, data.vendors)


def vendor_co_mentions(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Find vendor pairs that co-occur in at least two negative articles."""
    return network.co_mentions(JobData(spark, data_dir, rules, stored).hits)


def vendor_exposure_hops(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Compute each vendor's hop distance to the 20 highest-risk vendors in the negative-news co-mention graph."""
    data = JobData(spark, data_dir, rules, stored)
    return network.exposure_hops(data.hits, data.vendors)


def propagate_vendor_risk(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = Rules(),
    stored: Stored = Stored(),
) -> DataFrame:
    """Propagate risk through the vendor co-mention graph to identify risk by association."""
    data = JobData(spark, data_dir, rules, stored)
    return network.propagated_risk(data.hits, data.vendors)
