"""Shared SQL fragments for the ``*_sql`` modules, which define the DuckDB reference queries for the jobs.

The queries read the input tables by name and assume the default ``Rules``. They favour clarity over
performance, and the tests compare each job's output with its reference query.
"""

CUTOFF = "TIMESTAMPTZ '2020-07-01 00:00:00+00'"

# Shared WITH clause. Follow it with a SELECT, or with a comma and additional CTEs.
BASE_CTES = rf"""
WITH records AS MATERIALIZED (
    SELECT *,
        row_number() OVER () AS record_no,
        make_timestamp(epoch_us(partition_time)) AS loaded_at,
        CASE WHEN regexp_full_match(score, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(score AS DOUBLE)) THEN try_cast(score AS DOUBLE) END AS tone,
        CASE WHEN regexp_full_match(digits, '[0-9]{{14}}')
            THEN try_strptime(digits, '%Y%m%d%H%M%S') END AS published_at,
        list_filter(list_distinct(string_split(lower(concat_ws(';', persons, organizations)), ';')),
            lambda entity: entity <> '') AS entities
    FROM (SELECT *, split_part(v2tone, ',', 1) AS score, CAST(article_date AS VARCHAR) AS digits FROM news_articles)
),
negative AS (
    SELECT * FROM records
    WHERE partition_time >= {CUTOFF} AND tone < -1 AND document_identifier IS NOT NULL
        AND coalesce(persons, organizations) IS NOT NULL
),
vendors AS (
    SELECT *, list_distinct(list_transform(vendor_names, lambda name: lower(name))) AS aliases
    FROM (
        SELECT *, list_sort(list_distinct(list_filter(
            [vendor_name, name_clean, name_noabbr, name_translated, name_translated_noabbr],
            lambda name: name <> ''))) AS vendor_names
        FROM watchlist
    )
),
codes AS (SELECT DISTINCT vendor_id FROM watchlist WHERE vendor_id IS NOT NULL),
row_aliases AS (SELECT watch_id, vendor_id, unnest(aliases) AS alias_name FROM vendors),
record_entities AS (SELECT record_no, unnest(entities) AS entity FROM records),
matches AS (
    SELECT DISTINCT watch_id, vendor_id, record_no FROM row_aliases JOIN record_entities ON alias_name = entity
),
hits AS (
    SELECT vendor_id, document_identifier, min(tone) AS tone, max(published_at) AS published_at
    FROM matches JOIN negative USING (record_no)
    WHERE vendor_id IS NOT NULL
    GROUP BY ALL
),
titles AS (
    SELECT * FROM (
        SELECT url AS document_identifier, make_timestamp(epoch_us(seen_at)) AS last_sighted,
            coalesce(title, '') AS known_title, coalesce(lang, '') AS known_lang
        FROM article_meta WHERE seen_at >= {CUTOFF}
    )
    QUALIFY row_number() OVER (
        PARTITION BY document_identifier ORDER BY last_sighted DESC, known_title DESC, known_lang DESC) = 1
),
titled_hits AS (
    SELECT hits.*, coalesce(known_title, '') AS title, coalesce(known_lang, '') AS lang
    FROM hits LEFT JOIN titles USING (document_identifier)
),
news AS (
    SELECT watch_id, vendors.vendor_id, sid, vendor_names, article_date, document_identifier, persons,
        organizations, tone, coalesce(known_title, '') AS title, coalesce(known_lang, '') AS lang, published_at
    FROM matches JOIN vendors USING (watch_id) JOIN negative USING (record_no)
    LEFT JOIN titles USING (document_identifier)
)"""

# Append to BASE_CTES. Matches aliases against negative records, treating each alias as a LIKE pattern.
PATTERN_MATCHES_CTE = """,
pattern_matches AS (
    SELECT watch_id, record_no, bool_and(regexp_matches(alias_name, '[%_;]')) AS pattern_only
    FROM row_aliases
    JOIN (SELECT record_no, lower(concat(';', persons, ';', organizations, ';')) AS listing FROM negative)
        ON listing LIKE '%;' || alias_name || ';%'
    GROUP BY ALL
)"""
