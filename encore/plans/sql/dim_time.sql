WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
)
SELECT start_time,
       CAST(year(start_time) AS INTEGER) AS year,
       CAST(month(start_time) AS INTEGER) AS month,
       CAST(day(start_time) AS INTEGER) AS day,
       CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(week(start_time) AS INTEGER) AS week,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT start_time FROM plays)
