WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
)
SELECT sessionId AS session_id, min(userId) AS user_id, min(start_time) AS session_start,
       max(start_time) AS session_end, count(*) AS plays, sum(length) AS seconds,
       count(DISTINCT (song, artist)) AS songs
FROM plays GROUP BY sessionId
