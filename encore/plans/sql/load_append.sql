WITH plays AS (
    SELECT * FROM listen_events WHERE auth = 'Logged In' AND length > 0 AND userId IS NOT NULL
),
ranked AS (
    SELECT *, ts < 1608508800000 AS is_old,
           row_number() OVER (PARTITION BY userId, ts < 1608508800000
               ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn
    FROM plays
),
latest AS (
    SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, is_old
    FROM ranked WHERE rn = 1
),
valid AS (
    SELECT * FROM latest
    WHERE user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
      AND gender IS NOT NULL AND level IS NOT NULL AND strlen(gender) <= 1 AND strlen(level) <= 4
      AND strlen(first_name) <= 254 AND strlen(last_name) <= 254
),
old AS (SELECT user_id, first_name, last_name, gender, level FROM valid WHERE is_old),
batch AS (SELECT user_id, first_name, last_name, gender, level FROM valid WHERE NOT is_old)
SELECT * FROM old
UNION ALL
SELECT * FROM batch
