WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
),
counts AS (
    SELECT song, artist, count(*) AS plays, count(DISTINCT userId) AS listeners
    FROM plays GROUP BY song, artist
)
SELECT CAST(rank() OVER (ORDER BY plays DESC) AS INTEGER) AS rank, song, artist, plays, listeners
FROM counts QUALIFY rank <= 20
