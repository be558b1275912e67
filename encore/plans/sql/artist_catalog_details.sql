SELECT artist_name, max(artist_location) AS location, max(artist_latitude) AS latitude,
       max(artist_longitude) AS longitude, count(*) AS rows, count(DISTINCT artist_id) AS artist_ids
FROM song_catalog GROUP BY artist_name
