"""DuckDB reference queries for the dashboard jobs."""

from tonewatch.plans.shared_sql import BASE_CTES

FLAT_REPORT = f"""{BASE_CTES}
SELECT nullif(vendor_id, '') AS vendor_id, nullif(sid, '') AS sid, article_date,
    nullif(document_identifier, '') AS document_identifier, title, lang, nullif(persons, '') AS persons, tone,
    array_to_string(vendor_names, ', ') AS vendor_names
FROM news
"""

NEWS_CUBE = f"""{BASE_CTES}
SELECT grouping(sid, article_year, lang)::INTEGER AS rolled_up, sid, article_year, lang, count(*) AS n_rows,
    count(DISTINCT vendor_id) AS n_vendors, count(DISTINCT document_identifier) AS n_articles,
    avg(tone) AS avg_tone, min(tone) AS min_tone
FROM (SELECT *, year(published_at)::INTEGER AS article_year FROM news)
GROUP BY CUBE (sid, article_year, lang)
HAVING n_rows > 0
"""

LANGUAGE_BREAKDOWN = f"""{BASE_CTES}
SELECT *, n_articles / sum(n_articles) OVER vendor AS vendor_share, bool_or(lang = 'ENGLISH') OVER vendor AS has_english
FROM (
    SELECT vendor_id, upper(lang) AS lang, count(*) AS n_articles, avg(tone) AS avg_tone FROM titled_hits GROUP BY ALL
)
WINDOW vendor AS (PARTITION BY vendor_id)
"""
