WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
),
flagged AS (
    SELECT userId, ts, start_time, sessionId,
           CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END
               AS new_visit
    FROM plays WHERE userId IS NOT NULL
    WINDOW w AS (PARTITION BY userId ORDER BY ts)
),
numbered AS (
    SELECT *, sum(new_visit) OVER (PARTITION BY userId ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
    FROM flagged
)
SELECT userId AS user_id, min(start_time) AS visit_start, max(start_time) AS visit_end,
       count(*) AS plays, count(DISTINCT sessionId) AS sessions
FROM numbered GROUP BY userId, visit
