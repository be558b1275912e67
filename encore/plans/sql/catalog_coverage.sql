WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
),
known AS (SELECT DISTINCT title, artist_name FROM song_catalog),
marked AS (
    SELECT CAST(p.start_time AS DATE) AS day, k.title IS NOT NULL AS matched
    FROM plays p LEFT JOIN known k ON p.song = k.title AND p.artist = k.artist_name
)
SELECT day, count(*) AS plays, count(*) FILTER (WHERE matched) AS matched_plays,
       (count(*) FILTER (WHERE matched)) / count(*) AS matched_share
FROM marked GROUP BY day
