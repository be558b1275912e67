WITH parsed AS (
    SELECT path,
        CASE WHEN json_type(j, '$."artist_id"') IS NULL OR json_type(j, '$."artist_id"') = 'NULL' THEN NULL ELSE json_extract_string(j, '$."artist_id"') END AS "artist_id",
        CASE WHEN json_type(j, '$."artist_latitude"') IS NULL OR json_type(j, '$."artist_latitude"') = 'NULL' THEN NULL WHEN json_type(j, '$."artist_latitude"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$."artist_latitude"') AS DOUBLE) WHEN json_type(j, '$."artist_latitude"') = 'VARCHAR' AND json_extract_string(j, '$."artist_latitude"') = '' THEN NULL WHEN json_type(j, '$."artist_latitude"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."artist_latitude"')) AS DOUBLE) END AS "artist_latitude",
        CASE WHEN json_type(j, '$."artist_location"') IS NULL OR json_type(j, '$."artist_location"') = 'NULL' THEN NULL ELSE json_extract_string(j, '$."artist_location"') END AS "artist_location",
        CASE WHEN json_type(j, '$."artist_longitude"') IS NULL OR json_type(j, '$."artist_longitude"') = 'NULL' THEN NULL WHEN json_type(j, '$."artist_longitude"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$."artist_longitude"') AS DOUBLE) WHEN json_type(j, '$."artist_longitude"') = 'VARCHAR' AND json_extract_string(j, '$."artist_longitude"') = '' THEN NULL WHEN json_type(j, '$."artist_longitude"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."artist_longitude"')) AS DOUBLE) END AS "artist_longitude",
        CASE WHEN json_type(j, '$."artist_name"') IS NULL OR json_type(j, '$."artist_name"') = 'NULL' THEN NULL ELSE json_extract_string(j, '$."artist_name"') END AS "artist_name",
        CASE WHEN json_type(j, '$."duration"') IS NULL OR json_type(j, '$."duration"') = 'NULL' THEN NULL WHEN json_type(j, '$."duration"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$."duration"') AS DOUBLE) WHEN json_type(j, '$."duration"') = 'VARCHAR' AND json_extract_string(j, '$."duration"') = '' THEN NULL WHEN json_type(j, '$."duration"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."duration"')) AS DOUBLE) END AS "duration",
        CASE WHEN json_type(j, '$."num_songs"') IS NULL OR json_type(j, '$."num_songs"') = 'NULL' THEN NULL WHEN json_type(j, '$."num_songs"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."num_songs"') AS INTEGER) WHEN json_type(j, '$."num_songs"') = 'VARCHAR' AND json_extract_string(j, '$."num_songs"') = '' THEN NULL WHEN json_type(j, '$."num_songs"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."num_songs"')) AS INTEGER) END AS "num_songs",
        CASE WHEN json_type(j, '$."song_id"') IS NULL OR json_type(j, '$."song_id"') = 'NULL' THEN NULL ELSE json_extract_string(j, '$."song_id"') END AS "song_id",
        CASE WHEN json_type(j, '$."title"') IS NULL OR json_type(j, '$."title"') = 'NULL' THEN NULL ELSE json_extract_string(j, '$."title"') END AS "title",
        CASE WHEN json_type(j, '$."year"') IS NULL OR json_type(j, '$."year"') = 'NULL' THEN NULL WHEN json_type(j, '$."year"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."year"') AS INTEGER) WHEN json_type(j, '$."year"') = 'VARCHAR' AND json_extract_string(j, '$."year"') = '' THEN NULL WHEN json_type(j, '$."year"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."year"')) AS INTEGER) END AS "year",
        NOT ((json_type(j, '$."artist_id"') IS NOT NULL AND json_type(j, '$."artist_id"') IN ('OBJECT', 'ARRAY')) OR (json_type(j, '$."artist_latitude"') IS NOT NULL AND json_type(j, '$."artist_latitude"') <> 'NULL' AND NOT (json_type(j, '$."artist_latitude"') = 'VARCHAR' AND json_extract_string(j, '$."artist_latitude"') = '') AND (CASE WHEN json_type(j, '$."artist_latitude"') IS NULL OR json_type(j, '$."artist_latitude"') = 'NULL' THEN NULL WHEN json_type(j, '$."artist_latitude"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$."artist_latitude"') AS DOUBLE) WHEN json_type(j, '$."artist_latitude"') = 'VARCHAR' AND json_extract_string(j, '$."artist_latitude"') = '' THEN NULL WHEN json_type(j, '$."artist_latitude"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."artist_latitude"')) AS DOUBLE) END) IS NULL) OR (json_type(j, '$."artist_location"') IS NOT NULL AND json_type(j, '$."artist_location"') IN ('OBJECT', 'ARRAY')) OR (json_type(j, '$."artist_longitude"') IS NOT NULL AND json_type(j, '$."artist_longitude"') <> 'NULL' AND NOT (json_type(j, '$."artist_longitude"') = 'VARCHAR' AND json_extract_string(j, '$."artist_longitude"') = '') AND (CASE WHEN json_type(j, '$."artist_longitude"') IS NULL OR json_type(j, '$."artist_longitude"') = 'NULL' THEN NULL WHEN json_type(j, '$."artist_longitude"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$."artist_longitude"') AS DOUBLE) WHEN json_type(j, '$."artist_longitude"') = 'VARCHAR' AND json_extract_string(j, '$."artist_longitude"') = '' THEN NULL WHEN json_type(j, '$."artist_longitude"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."artist_longitude"')) AS DOUBLE) END) IS NULL) OR (json_type(j, '$."artist_name"') IS NOT NULL AND json_type(j, '$."artist_name"') IN ('OBJECT', 'ARRAY')) OR (json_type(j, '$."duration"') IS NOT NULL AND json_type(j, '$."duration"') <> 'NULL' AND NOT (json_type(j, '$."duration"') = 'VARCHAR' AND json_extract_string(j, '$."duration"') = '') AND (CASE WHEN json_type(j, '$."duration"') IS NULL OR json_type(j, '$."duration"') = 'NULL' THEN NULL WHEN json_type(j, '$."duration"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$."duration"') AS DOUBLE) WHEN json_type(j, '$."duration"') = 'VARCHAR' AND json_extract_string(j, '$."duration"') = '' THEN NULL WHEN json_type(j, '$."duration"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."duration"')) AS DOUBLE) END) IS NULL) OR (json_type(j, '$."num_songs"') IS NOT NULL AND json_type(j, '$."num_songs"') <> 'NULL' AND NOT (json_type(j, '$."num_songs"') = 'VARCHAR' AND json_extract_string(j, '$."num_songs"') = '') AND (CASE WHEN json_type(j, '$."num_songs"') IS NULL OR json_type(j, '$."num_songs"') = 'NULL' THEN NULL WHEN json_type(j, '$."num_songs"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."num_songs"') AS INTEGER) WHEN json_type(j, '$."num_songs"') = 'VARCHAR' AND json_extract_string(j, '$."num_songs"') = '' THEN NULL WHEN json_type(j, '$."num_songs"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."num_songs"')) AS INTEGER) END) IS NULL) OR (json_type(j, '$."song_id"') IS NOT NULL AND json_type(j, '$."song_id"') IN ('OBJECT', 'ARRAY')) OR (json_type(j, '$."title"') IS NOT NULL AND json_type(j, '$."title"') IN ('OBJECT', 'ARRAY')) OR (json_type(j, '$."year"') IS NOT NULL AND json_type(j, '$."year"') <> 'NULL' AND NOT (json_type(j, '$."year"') = 'VARCHAR' AND json_extract_string(j, '$."year"') = '') AND (CASE WHEN json_type(j, '$."year"') IS NULL OR json_type(j, '$."year"') = 'NULL' THEN NULL WHEN json_type(j, '$."year"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."year"') AS INTEGER) WHEN json_type(j, '$."year"') = 'VARCHAR' AND json_extract_string(j, '$."year"') = '' THEN NULL WHEN json_type(j, '$."year"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."year"')) AS INTEGER) END) IS NULL)) AS good
    FROM (SELECT path, body AS t, CASE WHEN CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END THEN CAST(body AS JSON) END AS j
          FROM song_files ) raw
    WHERE j IS NOT NULL
    UNION ALL
    SELECT path, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, false
    FROM song_files WHERE NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
      
)
SELECT "artist_id", "artist_latitude", "artist_location", "artist_longitude", "artist_name", "duration", "num_songs", "song_id", "title", "year" FROM parsed WHERE good
