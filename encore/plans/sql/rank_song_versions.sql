SELECT song_id, title, artist_name, duration,
       CAST(dense_rank() OVER (PARTITION BY title, artist_name ORDER BY duration DESC NULLS FIRST)
            AS INTEGER) AS version_rank
FROM song_catalog
