WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
)
SELECT CAST(start_time AS DATE) AS day, level, count(*) AS plays,
       count(DISTINCT userId) AS listeners, sum(length) AS seconds
FROM plays GROUP BY CAST(start_time AS DATE), level
