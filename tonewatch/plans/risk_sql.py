"""DuckDB reference queries for the risk jobs."""

from tonewatch.plans.shared_sql import CUTOFF, BASE_CTES

RISK_SCORES_SQL = f"""{BASE_CTES}
SELECT vendor_id, count(tone) AS n_articles, avg(tone) AS avg_tone, min(tone) AS min_tone,
    max(published_at) AS last_seen, coalesce(-sum(tone), 0) AS risk_score
FROM codes LEFT JOIN hits USING (vendor_id)
GROUP BY vendor_id
"""

RISKIEST_VENDORS_SQL = f"""{BASE_CTES},
scores AS (SELECT vendor_id, count(*) AS n_articles, -sum(tone) AS risk_score FROM hits GROUP BY vendor_id),
first_names AS (SELECT vendor_id, first(vendor_name ORDER BY watch_id) AS vendor_name FROM watchlist GROUP BY vendor_id)
SELECT row_number() OVER (ORDER BY round(risk_score, 6) DESC, vendor_id)::INTEGER AS risk_rank,
    vendor_id, vendor_name, n_articles, risk_score
FROM scores JOIN first_names USING (vendor_id)
QUALIFY risk_rank <= 20
"""

SENTIMENT_DISTRIBUTION_SQL = f"""{BASE_CTES},
articles AS (
    SELECT vendor_id, document_identifier, min(tone) AS tone
    FROM matches JOIN records USING (record_no)
    WHERE partition_time >= {CUTOFF} AND document_identifier IS NOT NULL
    GROUP BY ALL
)
SELECT vendor_id, count(*) FILTER (tone < -1) AS n_negative, count(*) FILTER (tone BETWEEN -1 AND 1) AS n_neutral,
    count(*) FILTER (tone > 1) AS n_positive, count(document_identifier) - count(tone) AS n_unrated,
    n_negative / nullif(count(tone), 0) AS negative_share
FROM codes LEFT JOIN articles USING (vendor_id)
GROUP BY vendor_id
"""

MOST_NEGATIVE_ARTICLES_SQL = f"""{BASE_CTES}
SELECT vendor_id,
    row_number() OVER (
        PARTITION BY vendor_id ORDER BY tone, published_at DESC NULLS LAST, document_identifier
    )::INTEGER AS article_rank,
    document_identifier, tone, published_at, title, lang
FROM titled_hits
QUALIFY article_rank <= 5
"""

STORY_COUNTS_SQL = rf"""{BASE_CTES},
headlines AS (
    SELECT *, trim(regexp_replace(lower(split_part(title, '|', 1)), '[\t-\r ]+', ' ', 'g'), ' ') AS headline
    FROM titled_hits
),
stories AS (
    SELECT vendor_id, count(*) AS copies, min(tone) AS tone FROM headlines WHERE headline <> ''
    GROUP BY vendor_id, headline
    UNION ALL SELECT vendor_id, 1, tone FROM headlines WHERE headline = ''
)
SELECT vendor_id, sum(copies)::BIGINT AS n_articles, count(*) AS n_stories, max(copies) AS max_copies,
    -sum(tone) AS story_score
FROM stories
GROUP BY vendor_id
"""

OUTLET_RELATIVE_TONE_SQL = f"""{BASE_CTES},
rated AS (
    SELECT *, avg(tone) OVER (PARTITION BY source_name) AS outlet_tone
    FROM records WHERE partition_time >= {CUTOFF} AND source_name IS NOT NULL AND tone IS NOT NULL
),
covered AS (
    SELECT *, count(*) OVER (PARTITION BY vendor_id, source_name) AS from_outlet
    FROM (SELECT DISTINCT vendor_id, record_no FROM matches) JOIN rated USING (record_no)
    WHERE vendor_id IS NOT NULL AND tone < -1 AND document_identifier IS NOT NULL
)
SELECT vendor_id, count(*) AS n_records, count(DISTINCT source_name) AS n_outlets, avg(tone) AS avg_tone,
    avg(outlet_tone) AS usual_tone, max(from_outlet) / count(*) AS top_outlet_share
FROM covered
GROUP BY vendor_id
"""

ASSOCIATED_PERSONS_SQL = f"""{BASE_CTES},
named AS (
    SELECT vendor_id, document_identifier, unnest(string_split(lower(persons), ';')) AS person
    FROM news WHERE vendor_id IS NOT NULL
),
counted AS (
    SELECT vendor_id, person, count(DISTINCT document_identifier) AS n_articles
    FROM named ANTI JOIN (SELECT vendor_id, alias_name AS person FROM row_aliases) USING (vendor_id, person)
    WHERE person <> ''
    GROUP BY ALL
)
SELECT vendor_id, row_number() OVER (PARTITION BY vendor_id ORDER BY n_articles DESC, person)::INTEGER AS person_rank,
    person, n_articles
FROM counted
QUALIFY person_rank <= 5
"""

# Exact distinct counts that the reach sketches approximate.
EXACT_REACH_SQL = f"""{BASE_CTES}
SELECT vendor_id, count(DISTINCT record_no) AS n_records, count(DISTINCT document_identifier) AS n_urls,
    count(DISTINCT source_name) AS n_outlets
FROM matches JOIN records USING (record_no)
WHERE vendor_id IS NOT NULL AND document_identifier IS NOT NULL
GROUP BY vendor_id
"""
