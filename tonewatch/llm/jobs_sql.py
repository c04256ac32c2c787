"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER alike AS keep_id, count(*) OVER alike AS group_size, doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM normalised WINDOW alike AS (PARTITION BY content)
"""

FILTER_STEPS_SQL = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT '' AS filter_order
    UNION ALL SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
           concat(if(len(words) < 100, 'A', ''),
                  if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(content, '[A-Z]')) > 10 * length(content), 'C', ''),
                  if(regexp_matches(content, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', '')) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
),
fates AS (
    SELECT *, coalesce(list_filter(range(1, 6), lambda place: contains(failed, filter_order[place]))[1], 6) AS gone_at
    FROM judged JOIN orders ON length(filter_order) = 5
),
steps AS (
    SELECT part, filter_order, instr(filter_order, letter)::INT AS step, letter,
           count(*) FILTER (gone_at > instr(filter_order, letter)) AS kept,
           count(*) FILTER (gone_at = instr(filter_order, letter)) AS removed,
           count(*) FILTER (gone_at < instr(filter_order, letter) AND contains(failed, letter)) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (gone_at = instr(filter_order, letter) AND is_good) AS good_lost,
           count(*) FILTER (gone_at = instr(filter_order, letter) AND is_toxic) AS toxic_lost
    FROM fates, letters GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS "filter"
FROM steps
"""
