WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
),
weeks AS (
    SELECT DISTINCT userId, CAST(date_trunc('week', start_time) AS DATE) AS week
    FROM plays WHERE userId IS NOT NULL
),
cohorts AS (SELECT userId, min(week) AS cohort_week FROM weeks GROUP BY userId),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, w.week) // 7 AS INTEGER) AS week_offset,
       count(*) AS users, any_value(s.cohort_size) AS cohort_size
FROM weeks w JOIN cohorts c ON w.userId = c.userId JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY c.cohort_week, week_offset
