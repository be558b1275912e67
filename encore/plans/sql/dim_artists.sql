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
)
SELECT * FROM artists
