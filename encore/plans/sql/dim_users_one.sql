WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY userId
        ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn
    FROM plays WHERE userId IS NOT NULL
)
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM ranked WHERE rn = 1
