"""DuckDB reference queries for the feed jobs."""

from tonewatch.plans.shared_sql import BASE_CTES

NEGATIVE_NEWS = f"""{BASE_CTES}
SELECT article_date, document_identifier, persons, organizations, tone FROM negative
"""

LANDED_PER_DAY = f"""{BASE_CTES}
SELECT load_day, count(*) FILTER (readable) AS n_stored, count(*) FILTER (NOT readable) AS n_quarantined,
    count(*) FILTER (readable AND published_at::DATE < load_day) AS n_late,
    count(DISTINCT document_identifier) FILTER (readable) AS n_urls
FROM (SELECT *, loaded_at::DATE AS load_day, tone IS NOT NULL AND published_at IS NOT NULL AS readable FROM records)
GROUP BY load_day
"""

WINDOW_MOVEMENT = f"""{BASE_CTES}
SELECT date_trunc('month', loaded_at)::DATE AS load_month,
    count(*) FILTER (loaded_at < '2025-01-15') AS n_before,
    count(*) FILTER (loaded_at < '2020-07-01') AS n_expired,
    count(*) FILTER (loaded_at >= '2025-01-15') AS n_added,
    count(*) FILTER (loaded_at >= '2020-07-01') AS n_after
FROM records
WHERE loaded_at >= '2020-01-15' AND tone < -1 AND document_identifier IS NOT NULL
    AND coalesce(persons, organizations) IS NOT NULL
GROUP BY load_month
"""

ENTITY_SUMMARY = f"""{BASE_CTES}
SELECT entity, count(*) AS n_records,
    count(*) FILTER (list_contains(string_split(lower(persons), ';'), entity)) AS n_as_person,
    count(*) FILTER (list_contains(string_split(lower(organizations), ';'), entity)) AS n_as_organization,
    count(DISTINCT document_identifier) AS n_urls, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM record_entities JOIN records USING (record_no)
GROUP BY entity
"""

FREQUENT_ENTITIES = f"""{BASE_CTES}
SELECT entity, count(*) AS est_records, entity IN (SELECT alias_name FROM row_aliases) AS is_watched
FROM record_entities JOIN negative USING (record_no)
GROUP BY entity
HAVING 500 * count(*) >= (SELECT count(*) FROM negative)
"""

CURRENT_METADATA = """
SELECT * FROM (
    SELECT url, make_timestamp(epoch_us(seen_at)) AS seen_at, coalesce(title, '') AS title, coalesce(lang, '') AS lang
    FROM article_meta WHERE url IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY seen_at DESC NULLS LAST, title DESC, lang DESC) = 1
"""
