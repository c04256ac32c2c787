"""DuckDB reference queries for the trend jobs."""

from tonewatch.plans.shared_sql import BASE_CTES

MONTHLY_TREND_SQL = f"""{BASE_CTES},
months AS (
    SELECT vendor_id, date_trunc('month', published_at)::DATE AS month_start, count(*) AS n_articles,
        -sum(tone) AS risk_score
    FROM hits WHERE published_at IS NOT NULL
    GROUP BY ALL
)
SELECT this.vendor_id, this.month_start, this.n_articles, this.risk_score,
    sum(if(past.month_start + INTERVAL 1 MONTH = this.month_start, past.n_articles, 0))::BIGINT AS previous_articles,
    sum(past.risk_score) AS trailing_score
FROM months this JOIN months past USING (vendor_id)
WHERE date_diff('month', past.month_start, this.month_start) BETWEEN 0 AND 11
GROUP BY ALL
"""

WEEKLY_SPIKES_SQL = f"""{BASE_CTES},
weeks AS (
    SELECT vendor_id, date_trunc('week', published_at)::DATE AS week_start, count(*) AS n_articles,
        min(tone) AS min_tone
    FROM hits WHERE published_at IS NOT NULL
    GROUP BY ALL
)
SELECT this.vendor_id, this.week_start, this.n_articles,
    sum(if(past.week_start < this.week_start, past.n_articles, 0))::BIGINT AS n_before, this.min_tone
FROM weeks this JOIN weeks past USING (vendor_id)
WHERE this.week_start - past.week_start BETWEEN 0 AND 12 * 7
GROUP BY this.vendor_id, this.week_start, this.n_articles, this.min_tone
HAVING this.n_articles >= 3 AND 4 * this.n_articles > n_before
"""

EPISODES_SQL = f"""{BASE_CTES},
gaps AS (
    SELECT *, epoch(published_at) - lag(epoch(published_at)) OVER (PARTITION BY vendor_id ORDER BY published_at) AS gap
    FROM hits WHERE published_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 7 * 24 * 3600)
        OVER (PARTITION BY vendor_id ORDER BY published_at) AS episode_no
    FROM gaps
)
SELECT vendor_id, episode_no, min(published_at) AS started_at, max(published_at) AS ended_at, count(*) AS n_articles,
    min(tone) AS min_tone, -sum(tone) AS risk_score
FROM numbered
GROUP BY ALL
"""

RISK_CHANGES_SQL = f"""{BASE_CTES},
scores AS (
    SELECT vendor_id, sum(if(published_at >= '2024-07-01', -tone, 0)) AS score_now,
        sum(if(published_at < '2024-07-01', -tone, 0)) AS score_before
    FROM hits WHERE published_at >= '2023-07-01' AND published_at < '2025-07-01'
    GROUP BY vendor_id
)
SELECT *, rank() OVER (ORDER BY round(score_now, 6) DESC) AS rank_now,
    rank() OVER (ORDER BY round(score_before, 6) DESC) AS rank_before,
    CASE WHEN score_before = 0 THEN 'new' WHEN score_now = 0 THEN 'cleared' ELSE 'continuing' END AS movement
FROM scores
"""
