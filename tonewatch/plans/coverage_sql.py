"""DuckDB reference queries for the coverage jobs."""

from tonewatch.plans.shared_sql import CUTOFF, BASE_CTES

FUNNEL = f"""{BASE_CTES},
outcomes AS (
    SELECT source_name, CASE
        WHEN partition_time < {CUTOFF} THEN 'too_old'
        WHEN tone IS NULL THEN 'no_tone'
        WHEN tone >= -1 THEN 'not_negative'
        WHEN coalesce(persons, organizations) IS NULL THEN 'no_entities'
        WHEN document_identifier IS NULL THEN 'no_url'
        WHEN record_no IN (SELECT record_no FROM matches) THEN 'matched'
        ELSE 'no_vendor' END AS outcome
    FROM records
)
SELECT source_name, outcome, count(*) AS n_records,
    count(*) / sum(count(*)) OVER (PARTITION BY source_name) AS source_share
FROM outcomes
GROUP BY source_name, outcome
"""

TITLE_COVERAGE = f"""{BASE_CTES},
sightings AS (
    SELECT url AS document_identifier, count(*) FILTER (seen_at >= {CUTOFF}) AS n_recent FROM article_meta GROUP BY url
)
SELECT source_name, count(*) AS n_urls, count(*) FILTER (n_recent IS NULL) AS n_missing,
    count(*) FILTER (n_recent = 0) AS n_stale, count(*) FILTER (n_recent = 1) AS n_single,
    count(*) FILTER (n_recent > 1) AS n_multiple, count(*) FILTER (known_title <> '') AS n_titled
FROM (SELECT DISTINCT source_name, document_identifier FROM negative)
LEFT JOIN sightings USING (document_identifier) LEFT JOIN titles USING (document_identifier)
GROUP BY source_name
"""

VARIANT_YIELD = f"""{BASE_CTES},
name_columns(place, name_column) AS (
    VALUES (1, 'vendor_name'), (2, 'name_clean'), (3, 'name_noabbr'), (4, 'name_translated'),
        (5, 'name_translated_noabbr')
),
variants AS (
    SELECT watch_id, unnest([1, 2, 3, 4, 5]) AS place,
        lower(unnest([vendor_name, name_clean, name_noabbr, name_translated, name_translated_noabbr])) AS entity
    FROM watchlist
),
found AS (
    SELECT *, count(*) OVER pair AS n_finders, min(place) OVER pair AS first_finder
    FROM (
        SELECT DISTINCT place, watch_id, document_identifier
        FROM variants JOIN record_entities USING (entity) JOIN negative USING (record_no)
    )
    WINDOW pair AS (PARTITION BY watch_id, document_identifier)
)
SELECT name_column, count(watch_id) AS n_pairs, count(DISTINCT watch_id) AS n_rows,
    count(*) FILTER (n_finders = 1) AS n_only, count(*) FILTER (first_finder = place) AS n_first
FROM name_columns LEFT JOIN found USING (place)
GROUP BY name_column
"""

CURATION_UPLIFT = f"""{BASE_CTES},
scenarios AS (SELECT unnest(['base', 'corrections', 'aliases', 'both']) AS scenario),
usable AS (
    SELECT unnest(['base', 'corrections', 'aliases', 'both']) AS scenario, vendor_id, alias_name AS entity
    FROM row_aliases
    UNION SELECT unnest(['corrections', 'both']), vendor_id, lower(corrected_name) FROM name_corrections
    UNION SELECT unnest(['aliases', 'both']), vendor_id, lower(alias_name) FROM extra_aliases
),
found AS (
    SELECT DISTINCT scenario, vendor_id, document_identifier
    FROM usable JOIN codes USING (vendor_id) JOIN record_entities USING (entity) JOIN negative USING (record_no)
)
SELECT scenario, count(vendor_id) AS n_hits, count(DISTINCT vendor_id) AS n_vendors,
    (n_hits - (SELECT count(*) FROM hits)) / (SELECT nullif(count(*), 0) FROM hits) AS uplift
FROM scenarios LEFT JOIN found USING (scenario)
GROUP BY scenario
"""

THRESHOLD_SENSITIVITY = f"""{BASE_CTES},
choices AS (SELECT threshold, unnest([1, 2, 3, 5]) AS years FROM unnest([0, -1, -2, -3, -5]::DOUBLE[]) t(threshold)),
mentions AS (
    SELECT * FROM matches JOIN records USING (record_no) WHERE vendor_id IS NOT NULL AND document_identifier IS NOT NULL
),
found AS (
    SELECT DISTINCT threshold, years, vendor_id, document_identifier
    FROM choices LEFT JOIN mentions ON tone < threshold AND loaded_at >= make_date(2025 - years, 7, 1)
)
SELECT threshold, years, count(vendor_id) AS n_hits, count(DISTINCT vendor_id) AS n_vendors FROM found GROUP BY ALL
"""
