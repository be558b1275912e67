SELECT title, artist_name, count(*) AS rows, count(DISTINCT song_id) AS song_ids,
       count(DISTINCT duration) AS durations
FROM song_catalog WHERE title IS NOT NULL
GROUP BY title, artist_name HAVING count(*) >= 2
