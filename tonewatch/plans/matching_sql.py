"""DuckDB reference queries for the matching jobs."""

from tonewatch.plans.shared_sql import PATTERN_MATCHES_CTE, BASE_CTES

ALL_MENTIONS = f"""{BASE_CTES}
SELECT watch_id, vendors.vendor_id, article_date, document_identifier,
    list_sort(list_intersect(aliases, entities)) AS matched_aliases, tone,
    CASE WHEN tone < -1 THEN 'negative' WHEN tone > 1 THEN 'positive' WHEN tone <= 1 THEN 'neutral' END AS sentiment
FROM matches JOIN vendors USING (watch_id) JOIN records USING (record_no)
WHERE document_identifier IS NOT NULL
"""

PATTERN_MATCHES = f"""{BASE_CTES}{PATTERN_MATCHES_CTE}
SELECT watch_id, document_identifier, count(*) AS n_records, bool_and(pattern_only) AS pattern_only
FROM pattern_matches JOIN negative USING (record_no)
GROUP BY ALL
"""

_AND_NEGATIVE_ENTITIES = """,
negative_entities AS (
    SELECT entity, count(DISTINCT document_identifier) AS n_articles
    FROM record_entities JOIN negative USING (record_no)
    GROUP BY entity
)"""

CONTAINED_ALIASES = f"""{BASE_CTES}{_AND_NEGATIVE_ENTITIES}
SELECT watch_id, entity, first(alias_name ORDER BY length(alias_name) DESC, alias_name) AS contained_alias, n_articles
FROM negative_entities JOIN row_aliases ON contains(' ' || entity || ' ', ' ' || alias_name || ' ')
JOIN vendors USING (watch_id)
WHERE NOT list_contains(aliases, entity)
GROUP BY ALL
"""

# DuckDB's levenshtein() operates on bytes, so join on prefix and suffix instead. Two strings are within edit
# distance 1 if and only if they match before and after a gap of at most one code point.
MISSPELT_ENTITIES = f"""{BASE_CTES}{_AND_NEGATIVE_ENTITIES},
texts AS (SELECT entity AS whole FROM negative_entities UNION SELECT alias_name FROM row_aliases),
gaps AS (
    SELECT whole, left(whole, place) AS head, unnest([whole[place + 1:], whole[place + 2:]]) AS tail
    FROM (SELECT whole, unnest(range(length(whole) + 1)) AS place FROM texts)
),
one_edit AS (
    SELECT DISTINCT one.whole AS entity, other.whole AS alias_name FROM gaps one JOIN gaps other USING (head, tail)
)
SELECT watch_id, entity, min(alias_name) AS nearest_alias, n_articles
FROM one_edit JOIN negative_entities USING (entity) JOIN row_aliases USING (alias_name) JOIN vendors USING (watch_id)
WHERE length(alias_name) >= 6 AND NOT list_contains(aliases, entity)
GROUP BY ALL
"""
