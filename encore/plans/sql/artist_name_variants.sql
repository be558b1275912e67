WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
),
played AS (SELECT artist AS name, count(*) AS plays FROM plays WHERE artist IS NOT NULL GROUP BY artist),
listed AS (
    SELECT artist_name AS name, count(*) AS catalog_rows FROM song_catalog
    WHERE artist_name IS NOT NULL GROUP BY artist_name
),
names AS (
    SELECT coalesce(p.name, l.name) AS name, coalesce(p.plays, 0) AS plays,
           coalesce(l.catalog_rows, 0) AS catalog_rows
    FROM played p FULL JOIN listed l ON p.name = l.name
),
normed AS (
    SELECT *, regexp_replace(trim(lower(nfc_normalize(name)), ' 	
'), '\s+', ' ', 'g') AS norm FROM names
)
SELECT norm, list_sort(list(name)) AS variants, CAST(sum(plays) AS BIGINT) AS plays,
       CAST(sum(catalog_rows) AS BIGINT) AS catalog_rows
FROM normed GROUP BY norm HAVING count(*) >= 2
