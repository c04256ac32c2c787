"""DuckDB reference queries for the alias curation jobs."""

from tonewatch.plans.shared_sql import BASE_CTES

AMBIGUOUS_ALIASES = f"""{BASE_CTES}
SELECT alias_name, count(DISTINCT vendor_id) AS n_vendors, count(DISTINCT record_no) AS n_records,
    n_vendors >= 2 AS is_shared, 200 * n_records > (SELECT count(*) FROM records) AS is_common
FROM row_aliases LEFT JOIN record_entities ON alias_name = entity
GROUP BY alias_name
HAVING n_vendors >= 2 OR 200 * n_records > (SELECT count(*) FROM records)
"""

ACRONYM_CANDIDATES = f"""{BASE_CTES},
neighbours AS (
    SELECT watch_id, entity, document_identifier, unnest(aliases) AS alias_name
    FROM matches JOIN vendors USING (watch_id) JOIN records USING (record_no) JOIN record_entities USING (record_no)
    WHERE length(entity) >= 3 AND NOT contains(entity, ' ') AND NOT list_contains(aliases, entity)
)
SELECT watch_id, entity AS candidate, count(DISTINCT document_identifier) AS n_articles
FROM neighbours
WHERE entity[1] = alias_name[1] AND 3 * length(entity) <= 2 * length(alias_name)
    AND regexp_matches(alias_name, '(?s)' || array_to_string(
        list_transform(string_split(entity, ''), lambda letter: regexp_escape(letter)), '.*'))
GROUP BY ALL
HAVING n_articles >= 2
"""
