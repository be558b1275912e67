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
SELECT 'songplays' AS table_name, 'session_id' AS column_name, count(*) FILTER (WHERE session_id IS NULL) AS null_rows FROM songplays
UNION ALL
SELECT 'songplays' AS table_name, 'songplay_id' AS column_name, count(*) FILTER (WHERE songplay_id IS NULL) AS null_rows FROM songplays
UNION ALL
SELECT 'songplays' AS table_name, 'start_time' AS column_name, count(*) FILTER (WHERE start_time IS NULL) AS null_rows FROM songplays
UNION ALL
SELECT 'songplays' AS table_name, 'artist_id' AS column_name, count(*) FILTER (WHERE artist_id IS NULL) AS null_rows FROM songplays
UNION ALL
SELECT 'songplays' AS table_name, 'song_id' AS column_name, count(*) FILTER (WHERE song_id IS NULL) AS null_rows FROM songplays
UNION ALL
SELECT 'songplays' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows FROM songplays
UNION ALL
SELECT 'songplays' AS table_name, 'level' AS column_name, count(*) FILTER (WHERE level IS NULL) AS null_rows FROM songplays
UNION ALL
SELECT 'songplays' AS table_name, 'location' AS column_name, count(*) FILTER (WHERE location IS NULL) AS null_rows FROM songplays
UNION ALL
SELECT 'songplays' AS table_name, 'user_agent' AS column_name, count(*) FILTER (WHERE user_agent IS NULL) AS null_rows FROM songplays
UNION ALL
SELECT 'artists' AS table_name, 'artist_id' AS column_name, count(*) FILTER (WHERE artist_id IS NULL) AS null_rows FROM artists
UNION ALL
SELECT 'artists' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS null_rows FROM artists
UNION ALL
SELECT 'songs' AS table_name, 'song_id' AS column_name, count(*) FILTER (WHERE song_id IS NULL) AS null_rows FROM songs
UNION ALL
SELECT 'songs' AS table_name, 'title' AS column_name, count(*) FILTER (WHERE title IS NULL) AS null_rows FROM songs
UNION ALL
SELECT 'songs' AS table_name, 'artist_id' AS column_name, count(*) FILTER (WHERE artist_id IS NULL) AS null_rows FROM songs
UNION ALL
SELECT 'time' AS table_name, 'start_time' AS column_name, count(*) FILTER (WHERE start_time IS NULL) AS null_rows FROM time_dim
UNION ALL
SELECT 'time' AS table_name, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS null_rows FROM time_dim
UNION ALL
SELECT 'time' AS table_name, 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS null_rows FROM time_dim
UNION ALL
SELECT 'time' AS table_name, 'day' AS column_name, count(*) FILTER (WHERE day IS NULL) AS null_rows FROM time_dim
UNION ALL
SELECT 'time' AS table_name, 'hour' AS column_name, count(*) FILTER (WHERE hour IS NULL) AS null_rows FROM time_dim
UNION ALL
SELECT 'time' AS table_name, 'week' AS column_name, count(*) FILTER (WHERE week IS NULL) AS null_rows FROM time_dim
UNION ALL
SELECT 'time' AS table_name, 'weekday' AS column_name, count(*) FILTER (WHERE weekday IS NULL) AS null_rows FROM time_dim
UNION ALL
SELECT 'users' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows FROM users
UNION ALL
SELECT 'users' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) AS null_rows FROM users
UNION ALL
SELECT 'users' AS table_name, 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL) AS null_rows FROM users
UNION ALL
SELECT 'users' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS null_rows FROM users
UNION ALL
SELECT 'users' AS table_name, 'level' AS column_name, count(*) FILTER (WHERE level IS NULL) AS null_rows FROM users
