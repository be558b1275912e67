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
)
SELECT * FROM songs
