"""DuckDB reference query for the translation service reliability report."""

SERVICE_RELIABILITY_SQL = """
WITH calls AS (
    SELECT *, nullif(if(detected_lang = 'en', source_text, lower(reply_text)), '') AS answer FROM translator_replies
),
asked AS (
    SELECT last(detected_lang ORDER BY reply_id) AS latest_lang, last(answer ORDER BY reply_id) AS latest_answer,
        count(*) AS n, count(answer) AS n_answers, count(DISTINCT answer) AS n_versions
    FROM calls GROUP BY source_text
)
SELECT if(latest_lang = 'he', 'iw', coalesce(latest_lang, 'auto')) AS name_lang, count(*) AS n_names,
    sum(n)::BIGINT AS n_calls, sum(n - n_answers) / sum(n) AS failure_rate,
    count(*) FILTER (n_answers = 0) AS n_unanswered,
    count(*) FILTER (n_answers > 0 AND latest_answer IS NULL) AS n_relapsed,
    count(*) FILTER (n_versions > 1) AS n_changed
FROM asked
GROUP BY name_lang
"""
