WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
),
known AS (SELECT DISTINCT title, artist_name FROM song_catalog),
names AS (SELECT DISTINCT artist_name FROM song_catalog WHERE artist_name IS NOT NULL),
unmatched AS (
    SELECT p.artist, count(*) AS plays, count(DISTINCT p.song) AS songs
    FROM plays p LEFT JOIN known k ON p.song = k.title AND p.artist = k.artist_name
    WHERE k.title IS NULL GROUP BY p.artist
)
SELECT u.artist, u.plays, u.songs, n.artist_name IS NOT NULL AS artist_in_catalog
FROM unmatched u LEFT JOIN names n ON u.artist = n.artist_name
