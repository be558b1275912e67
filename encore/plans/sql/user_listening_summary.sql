WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
),
latest AS (
    SELECT userId, level FROM (
        SELECT userId, level, row_number() OVER (PARTITION BY userId
            ORDER BY ts DESC, sessionId DESC, itemInSession DESC, level DESC) AS rn
        FROM plays WHERE userId IS NOT NULL
    ) WHERE rn = 1
)
SELECT p.userId AS user_id, count(*) AS plays, count(DISTINCT sessionId) AS sessions,
       count(DISTINCT (song, artist)) AS songs, sum(length) AS seconds,
       min(start_time) AS first_play, max(start_time) AS last_play, any_value(l.level) AS last_level
FROM plays p JOIN latest l ON p.userId = l.userId
GROUP BY p.userId
