WITH firsts AS (
    SELECT * FROM (
        SELECT userId, ts, level, registration, row_number() OVER (PARTITION BY userId
            ORDER BY ts, sessionId, itemInSession) AS rn
        FROM listen_events
        WHERE page = 'Cancellation Confirmation' AND userId IS NOT NULL
    ) WHERE rn = 1
)
SELECT f.userId AS user_id, make_timestamp(f.ts * 1000) AS churned_at,
       f.level AS level_at_churn,
       make_timestamp(CAST(trunc(f.registration) AS BIGINT) * 1000) AS registered_at,
       (SELECT count(*) FROM listen_events e WHERE e.userId = f.userId AND e.ts < f.ts
          AND e.auth = 'Logged In' AND e.length > 0) AS plays_before,
       (SELECT count(DISTINCT CAST(make_timestamp((e.ts - e.ts % 1000) * 1000) AS DATE))
          FROM listen_events e WHERE e.userId = f.userId) AS active_days
FROM firsts f
