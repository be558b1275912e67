WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
)
SELECT CAST(start_time AS DATE) AS day, count(DISTINCT userId) AS active_users,
       count(DISTINCT userId) FILTER (WHERE level = 'paid') AS paid_users, count(*) AS plays
FROM plays GROUP BY CAST(start_time AS DATE)
