"""Build the aliases used to search for vendors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewatch.functions.aliases import build_search_keys, vendor_names
from tonewatch.functions.text import escape
from tonewatch.operators.skew import skew_join


def build_aliases(watchlist: DataFrame) -> DataFrame:
    """Select each vendor row's ids and combine its five name columns into the ``vendor_names`` array."""
    return watchlist.select(
        "watch_id", "vendor_id", "sid", vendor_names().alias("vendor_names")
    )


def escape_aliases(vendors: DataFrame, output_col: str = "escaped_names") -> DataFrame:
    """Add a copy of ``vendor_names`` with regex metacharacters escaped, preserving order."""
    return vendors.withColumn(output_col, F.transform("vendor_names", escape))


def add_aliases(vendors: DataFrame, extra_aliases: DataFrame) -> DataFrame:
    """Merge manual aliases into ``vendor_names`` by ``vendor_id``; ``n_added`` counts the new names."""
    matched_aliases = skew_join(
        extra_aliases.filter(F.col("alias_name") != ""),
        vendors.select("vendor_id").distinct(),
        "vendor_id",
    )
    aliases_by_vendor = matched_aliases.groupBy("vendor_id").agg(
        F.collect_set("alias_name").alias("extras")
    )
    merged_names = F.sort_array(
        F.array_union("vendor_names", F.coalesce("extras", "vendor_names"))
    )
    n_added = (F.size(merged_names) - F.size("vendor_names")).cast("bigint")
    joined = skew_join(vendors, aliases_by_vendor, "vendor_id", "left")
    return joined.withColumns({"vendor_names": merged_names, "n_added": n_added}).drop(
        "extras"
    )


def row_aliases(vendors: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per ``watch_id`` and lowercased ``alias``, retaining ``keep_cols``."""
    return vendors.select(
        "watch_id", *keep_cols, F.explode(build_search_keys()).alias("alias")
    )


def vendor_aliases(vendors: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null ``vendor_id`` and lowercased ``alias`` across all vendor rows."""
    vendors_with_id = vendors.filter(F.col("vendor_id").isNotNull())
    return vendors_with_id.select(
        "vendor_id", F.explode(build_search_keys()).alias("alias")
    ).distinct()


def vendor_codes(vendors: DataFrame) -> DataFrame:
    """Return the distinct non-null ``vendor_id`` values."""
    return vendors.filter(F.col("vendor_id").isNotNull()).select("vendor_id").distinct()
