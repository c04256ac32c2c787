"""Column expressions for the aliases used to search for a vendor."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_COLUMNS = (
    "vendor_name",
    "name_clean",
    "name_noabbr",
    "name_translated",
    "name_translated_noabbr",
)


def vendor_names() -> Column:
    """Return the distinct non-empty values of the five name columns, unmodified and sorted by code point."""
    names_sql = ", ".join(f"coalesce({column}, '')" for column in NAME_COLUMNS)
    return F.expr(f"sort_array(array_remove(array_distinct(array({names_sql})), ''))")


def build_search_keys(names: Column | str = "vendor_names") -> Column:
    """Lowercase and deduplicate an array of names for matching against entities."""
    return F.array_distinct(F.transform(names, lambda name: F.lower(name)))


def is_abbreviation(candidate: Column, name: Column) -> Column:
    """Check whether ``candidate`` abbreviates ``name``.

    It must be a subsequence of ``name``, start with the same character and be at most two thirds as long.
    """

    def find_next_position(position: Column, character: Column) -> Column:
        return F.when(
            position > 0, F.position(character, name, position + 1)
        ).otherwise(0)

    remaining_chars = F.slice(F.split(candidate, ""), 2, F.length(candidate))
    return (
        name.startswith(F.left(candidate, F.lit(1)))
        & (3 * F.length(candidate) <= 2 * F.length(name))
        & (F.aggregate(remaining_chars, F.lit(1), find_next_position) > 0)
    )
