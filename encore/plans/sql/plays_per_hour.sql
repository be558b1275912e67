WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
)
SELECT date_trunc('hour', start_time) AS hour, count(*) AS plays,
       count(DISTINCT userId) AS listeners,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays, sum(length) AS seconds
FROM plays GROUP BY date_trunc('hour', start_time)
