WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
)
SELECT sessionId AS session_id, itemInSession AS item_in_session, start_time, userId AS user_id,
       artist, song, length, level, location, userAgent AS user_agent
FROM plays
