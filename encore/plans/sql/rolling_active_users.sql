WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
),
user_days AS (
    SELECT DISTINCT userId, CAST(start_time AS DATE) AS day FROM plays WHERE userId IS NOT NULL
),
dates AS (
    SELECT CAST(unnest(generate_series(min(CAST(start_time AS DATE)),
                                       max(CAST(start_time AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM plays
)
SELECT d.day,
       (SELECT count(*) FROM user_days u WHERE u.day = d.day) AS users_1d,
       (SELECT count(DISTINCT userId) FROM user_days u
          WHERE u.day BETWEEN d.day - INTERVAL 6 DAY AND d.day) AS users_7d
FROM dates d
