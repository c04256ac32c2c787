"""DuckDB SQL reference queries for the output of the alias jobs."""

from tonewatch.plans.shared_sql import BASE_CTES

PLAIN_AND_ESCAPED_ALIASES_SQL = rf"""{BASE_CTES}
SELECT watch_id, vendor_id, sid, vendor_names,
    list_transform(vendor_names, lambda name: regexp_replace(name, '[][.^$|?*+(){{}}\\]', '\\\0', 'g')) AS escaped_names
FROM vendors
"""

EXTENDED_ALIASES_SQL = f"""{BASE_CTES},
extras AS (SELECT vendor_id, list(alias_name) AS added FROM extra_aliases WHERE alias_name <> '' GROUP BY ALL),
extended AS (
    SELECT *, list_sort(list_distinct(vendor_names || coalesce(added, []))) AS all_names, len(vendor_names) AS n_own
    FROM vendors LEFT JOIN extras USING (vendor_id)
)
SELECT watch_id, vendor_id, all_names AS vendor_names, len(all_names) - n_own AS n_added FROM extended
"""
