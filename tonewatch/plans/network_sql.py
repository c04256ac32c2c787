"""DuckDB reference queries for the network jobs."""

from tonewatch.plans.shared_sql import BASE_CTES

CO_MENTIONS = f"""{BASE_CTES},
counted AS (SELECT *, count(*) OVER (PARTITION BY vendor_id) AS n_urls FROM hits)
SELECT a.vendor_id AS vendor_a, b.vendor_id AS vendor_b, count(*) AS n_shared,
    n_shared / (min(a.n_urls) + min(b.n_urls) - n_shared) AS overlap
FROM counted a JOIN counted b USING (document_identifier)
WHERE a.vendor_id < b.vendor_id
GROUP BY a.vendor_id, b.vendor_id
HAVING n_shared >= 2
"""

ALIAS_GROUPS_SQL = f"""{BASE_CTES},
links AS (
    SELECT a.watch_id AS one, b.watch_id AS other FROM row_aliases a JOIN row_aliases b USING (alias_name)
    UNION SELECT a.watch_id, b.watch_id FROM watchlist a JOIN watchlist b USING (vendor_id)
),
grouped AS (
    WITH RECURSIVE reach(watch_id, one) AS (
        SELECT watch_id, watch_id FROM watchlist
        UNION SELECT watch_id, other FROM reach JOIN links USING (one)
    )
    SELECT watch_id, min(one) AS group_id FROM reach GROUP BY watch_id
)
SELECT watch_id, group_id, count(*) OVER party AS group_rows, count(DISTINCT vendor_id) OVER party AS group_vendors
FROM grouped JOIN watchlist USING (watch_id)
WINDOW party AS (PARTITION BY group_id)
"""

PARTY_RISK_SQL = f"""{BASE_CTES},
parties AS ({ALIAS_GROUPS_SQL}),
party_hits AS (
    SELECT group_id, document_identifier, min(tone) AS tone, max(published_at) AS published_at
    FROM parties JOIN news USING (watch_id)
    GROUP BY ALL
)
SELECT group_id, group_rows, group_vendors, count(tone) AS n_articles, avg(tone) AS avg_tone, min(tone) AS min_tone,
    max(published_at) AS last_seen, coalesce(-sum(tone), 0) AS risk_score
FROM (SELECT DISTINCT group_id, group_rows, group_vendors FROM parties) LEFT JOIN party_hits USING (group_id)
GROUP BY ALL
"""
