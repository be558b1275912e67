WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
)
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT userId) AS listeners,
       count(DISTINCT CAST(start_time AS DATE)) AS days,
       count(*) / count(DISTINCT CAST(start_time AS DATE)) AS avg_plays
FROM plays GROUP BY ALL
