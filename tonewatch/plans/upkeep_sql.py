"""DuckDB SQL reference queries for the output of the maintenance jobs."""

from tonewatch.plans.shared_sql import BASE_CTES

NEWS_CHANGES_SQL = f"""{BASE_CTES},
earlier_titles AS (
    SELECT url AS document_identifier, coalesce(title, '') AS old_title, coalesce(lang, '') AS old_lang
    FROM article_meta
    WHERE seen_at >= TIMESTAMPTZ '2020-01-15 00:00:00+00' AND seen_at < TIMESTAMPTZ '2025-01-15 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY seen_at DESC, old_title DESC, old_lang DESC) = 1
),
ever_stored AS (
    SELECT watch_id, loaded_at,
        (coalesce(old_title, ''), coalesce(old_lang, '')) <> (coalesce(known_title, ''), coalesce(known_lang, ''))
            AS differs
    FROM matches JOIN records USING (record_no)
    LEFT JOIN earlier_titles USING (document_identifier) LEFT JOIN titles USING (document_identifier)
    WHERE loaded_at >= '2020-01-15' AND tone < -1 AND document_identifier IS NOT NULL
),
scores AS (
    SELECT vendor_id, coalesce(-sum(tone), 0) AS risk_score FROM codes LEFT JOIN hits USING (vendor_id) GROUP BY ALL
)
SELECT watch_id, vendor_id,
    count(*) FILTER (loaded_at < '2025-01-15') AS n_before,
    count(*) FILTER (loaded_at < '2020-07-01') AS n_expired,
    count(*) FILTER (loaded_at >= '2025-01-15') AS n_added,
    count(*) FILTER (differs AND loaded_at >= '2020-07-01' AND loaded_at < '2025-01-15') AS n_retitled,
    count(*) FILTER (loaded_at >= '2020-07-01') AS n_after,
    risk_score
FROM watchlist LEFT JOIN ever_stored USING (watch_id) LEFT JOIN scores USING (vendor_id)
GROUP BY ALL
"""

MENTION_STATUS_SQL = f"""{BASE_CTES},
verdicts AS (
    SELECT vendor_id, document_identifier, arg_max(is_vendor, review_id) AS is_vendor
    FROM mention_reviews WHERE is_vendor IS NOT NULL GROUP BY ALL
),
judged AS (
    SELECT vendor_id, document_identifier, is_vendor, count(*) AS n_rows, min(tone) AS tone
    FROM news LEFT JOIN verdicts USING (vendor_id, document_identifier)
    WHERE vendor_id IS NOT NULL GROUP BY ALL
)
SELECT vendor_id, count(*) FILTER (is_vendor) AS n_confirmed, count(*) FILTER (NOT is_vendor) AS n_dismissed,
    count(*) FILTER (is_vendor IS NULL) AS n_open,
    sum(if(is_vendor IS FALSE, 0, n_rows))::BIGINT AS n_kept,
    sum(if(is_vendor IS FALSE, n_rows, 0))::BIGINT AS n_set_aside,
    sum(if(is_vendor IS FALSE, 0, -tone)) AS risk_score
FROM judged GROUP BY vendor_id
"""
