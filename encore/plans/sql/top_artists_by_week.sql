WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
),
counts AS (
    SELECT CAST(isoyear(start_time) AS INTEGER) AS iso_year,
           CAST(week(start_time) AS INTEGER) AS iso_week, artist, count(*) AS plays
    FROM plays GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY iso_year, iso_week ORDER BY plays DESC) AS INTEGER)
           AS rank
    FROM counts
)
SELECT iso_year, iso_week, rank, artist, plays FROM ranked WHERE rank <= 5
