WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
),
names AS (SELECT DISTINCT artist AS name FROM plays),
details AS (
    SELECT artist_name, max(artist_location) AS location, max(artist_latitude) AS latitude,
           max(artist_longitude) AS longitude
    FROM song_catalog GROUP BY artist_name
),
artists AS (
    SELECT CAST(row_number() OVER (ORDER BY name DESC NULLS FIRST) AS INTEGER) AS artist_id,
           name, location, latitude, longitude
    FROM names LEFT JOIN details ON names.name = details.artist_name
),
versions AS (
    SELECT title AS c_title, artist_name AS c_artist, nullif(year, 0) AS year, duration
    FROM song_catalog
),
pairs AS (SELECT DISTINCT song AS title, artist FROM plays),
keyed AS (
    SELECT pairs.title, pairs.artist, artists.artist_id
    FROM pairs LEFT JOIN artists ON pairs.artist = artists.name
),
songs AS (
    SELECT CAST(row_number() OVER (ORDER BY keyed.title ASC NULLS LAST,
               keyed.artist_id ASC NULLS LAST, versions.duration DESC NULLS LAST,
               versions.year DESC NULLS LAST) AS INTEGER) AS song_id,
           keyed.title, keyed.artist_id, versions.year, versions.duration
    FROM keyed LEFT JOIN versions
      ON keyed.title = versions.c_title AND keyed.artist = versions.c_artist
),
songplays AS (
SELECT plays.sessionId AS session_id, plays.itemInSession AS songplay_id, plays.start_time,
       artists.artist_id, songs.song_id, plays.userId AS user_id, plays.level, plays.location,
       plays.userAgent AS user_agent
FROM plays
LEFT JOIN artists ON plays.artist = artists.name
LEFT JOIN songs ON plays.song = songs.title AND artists.artist_id = songs.artist_id
),
time_dim AS (
SELECT start_time,
       CAST(year(start_time) AS INTEGER) AS year,
       CAST(month(start_time) AS INTEGER) AS month,
       CAST(day(start_time) AS INTEGER) AS day,
       CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(week(start_time) AS INTEGER) AS week,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT start_time FROM plays)
),
user_plays AS (SELECT * FROM plays WHERE userId IS NOT NULL),
latest AS (SELECT userId, max(start_time) AS max_time FROM user_plays GROUP BY userId),
users AS (
SELECT p.userId AS user_id, p.firstName AS first_name, p.lastName AS last_name, p.gender, p.level
FROM user_plays p JOIN latest l ON p.userId = l.userId AND p.start_time = l.max_time
)
SELECT 'songplays.start_time' AS child, 'time.start_time' AS parent, count(*) FILTER (WHERE c.start_time IS NOT NULL AND c.start_time NOT IN (SELECT start_time FROM time_dim WHERE start_time IS NOT NULL)) AS orphan_rows, count(*) FILTER (WHERE c.start_time IS NULL) AS null_rows FROM songplays c
UNION ALL
SELECT 'songplays.user_id' AS child, 'users.user_id' AS parent, count(*) FILTER (WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS orphan_rows, count(*) FILTER (WHERE c.user_id IS NULL) AS null_rows FROM songplays c
UNION ALL
SELECT 'songplays.artist_id' AS child, 'artists.artist_id' AS parent, count(*) FILTER (WHERE c.artist_id IS NOT NULL AND c.artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL)) AS orphan_rows, count(*) FILTER (WHERE c.artist_id IS NULL) AS null_rows FROM songplays c
UNION ALL
SELECT 'songplays.song_id' AS child, 'songs.song_id' AS parent, count(*) FILTER (WHERE c.song_id IS NOT NULL AND c.song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL)) AS orphan_rows, count(*) FILTER (WHERE c.song_id IS NULL) AS null_rows FROM songplays c
UNION ALL
SELECT 'songs.artist_id' AS child, 'artists.artist_id' AS parent, count(*) FILTER (WHERE c.artist_id IS NOT NULL AND c.artist_id NOT IN (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL)) AS orphan_rows, count(*) FILTER (WHERE c.artist_id IS NULL) AS null_rows FROM songs c
