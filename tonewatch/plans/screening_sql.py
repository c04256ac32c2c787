"""DuckDB reference queries for the screening jobs."""

from tonewatch.plans.shared_sql import PATTERN_MATCHES_CTE, CUTOFF, BASE_CTES

VENDOR_NEWS_SQL = f"""{BASE_CTES}
SELECT * EXCLUDE (watch_id, published_at) FROM news
"""

PENDING_VENDOR_NEWS_SQL = f"""{BASE_CTES}
SELECT * EXCLUDE (published_at) FROM news ANTI JOIN screened_log USING (watch_id)
"""

LIKE_SEARCH_NEWS_SQL = rf"""{BASE_CTES}{PATTERN_MATCHES_CTE}
SELECT vendor_id, sid,
    list_sort(list_transform(vendor_names,
        lambda name: regexp_replace(name, '[][.^$|?*+(){{}}\\]', '\\\0', 'g'))) AS vendor_names,
    article_date, document_identifier, persons, organizations, tone,
    coalesce(title, '') AS title, coalesce(lang, '') AS lang
FROM pattern_matches JOIN vendors USING (watch_id) JOIN negative USING (record_no)
LEFT JOIN article_meta ON url = document_identifier
WHERE persons IS NOT NULL AND organizations IS NOT NULL AND (url IS NULL OR seen_at >= {CUTOFF})
"""

NEWS_PER_BATCHED_VENDOR_SQL = f"""{BASE_CTES}
SELECT watch_id, (row_number() OVER (ORDER BY watch_id) - 1) // 100 + 1 AS batch_no, 1::BIGINT AS times_logged,
    count(tone) AS n_news, count(nullif(title, '')) AS n_titled, min(tone) AS min_tone
FROM watchlist LEFT JOIN news USING (watch_id)
GROUP BY watch_id
"""

SCREENING_PROGRESS_SQL = """
SELECT n_vendors, n_vendors - n_pending AS n_screened, n_pending, (n_pending + 99) // 100 AS n_batches,
    n_log_null, n_log_repeats, n_log_unknown
FROM (
    SELECT (SELECT count(*) FROM watchlist) AS n_vendors,
        (SELECT count(*) FROM watchlist ANTI JOIN screened_log USING (watch_id)) AS n_pending,
        count(*) - count(watch_id) AS n_log_null,
        count(watch_id) - count(DISTINCT watch_id) AS n_log_repeats,
        (SELECT count(DISTINCT watch_id) FROM screened_log ANTI JOIN watchlist USING (watch_id)) AS n_log_unknown
    FROM screened_log
)
"""

NEXT_BATCH_SQL = f"""{BASE_CTES}
SELECT watch_id, vendor_id, sid, vendor_names FROM vendors ANTI JOIN screened_log USING (watch_id)
ORDER BY watch_id LIMIT 100
"""

NEXT_BATCH_HITS_SQL = f"""{BASE_CTES},
batch AS (SELECT watch_id FROM watchlist ANTI JOIN screened_log USING (watch_id) ORDER BY watch_id LIMIT 100)
SELECT watch_id, vendor_id, document_identifier, min(tone) AS tone
FROM batch JOIN matches USING (watch_id) JOIN negative USING (record_no)
GROUP BY ALL
"""

NEXT_BATCH_NEWS_SQL = f"""{BASE_CTES},
batch AS (SELECT watch_id FROM watchlist ANTI JOIN screened_log USING (watch_id) ORDER BY watch_id LIMIT 100)
SELECT * EXCLUDE (published_at) FROM news SEMI JOIN batch USING (watch_id)
"""
