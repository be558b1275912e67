WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
)
SELECT artist AS artist_name, CAST(start_time AS DATE) AS day, count(*) AS plays
FROM plays WHERE artist IS NOT NULL
GROUP BY artist, CAST(start_time AS DATE)
