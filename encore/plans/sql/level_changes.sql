WITH ordered AS (
    SELECT userId, ts, level,
           lag(level) OVER (PARTITION BY userId
               ORDER BY ts, sessionId, itemInSession, level) AS prev_level
    FROM listen_events WHERE userId IS NOT NULL AND level IS NOT NULL
)
SELECT userId AS user_id, make_timestamp((ts - ts % 1000) * 1000) AS changed_at,
       prev_level AS from_level, level AS to_level
FROM ordered WHERE prev_level IS NOT NULL AND prev_level <> level
