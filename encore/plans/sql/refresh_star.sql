WITH parsed_log AS (
    SELECT path, line_no,
        CASE WHEN json_type(j, '$."artist"') IS NULL OR json_type(j, '$."artist"') = 'NULL' THEN NULL ELSE json_extract_string(j, '$."artist"') END AS "artist",
        CASE WHEN json_type(j, '$."auth"') IS NULL OR json_type(j, '$."auth"') = 'NULL' THEN NULL ELSE json_extract_string(j, '$."auth"') END AS "auth",
        CASE WHEN json_type(j, '$."firstName"') IS NULL OR json_type(j, '$."firstName"') = 'NULL' THEN NULL ELSE json_extract_string(j, '$."firstName"') END AS "firstName",
        CASE WHEN json_type(j, '$."gender"') IS NULL OR json_type(j, '$."gender"') = 'NULL' THEN NULL ELSE json_extract_string(j, '$."gender"') END AS "gender",
        CASE WHEN json_type(j, '$."itemInSession"') IS NULL OR json_type(j, '$."itemInSession"') = 'NULL' THEN NULL WHEN json_type(j, '$."itemInSession"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."itemInSession"') AS INTEGER) WHEN json_type(j, '$."itemInSession"') = 'VARCHAR' AND json_extract_string(j, '$."itemInSession"') = '' THEN NULL WHEN json_type(j, '$."itemInSession"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."itemInSession"')) AS INTEGER) END AS "itemInSession",
        CASE WHEN json_type(j, '$."lastName"') IS NULL OR json_type(j, '$."lastName"') = 'NULL' THEN NULL ELSE json_extract_string(j, '$."lastName"') END AS "lastName",
        CASE WHEN json_type(j, '$."length"') IS NULL OR json_type(j, '$."length"') = 'NULL' THEN NULL WHEN json_type(j, '$."length"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$."length"') AS DOUBLE) WHEN json_type(j, '$."length"') = 'VARCHAR' AND json_extract_string(j, '$."length"') = '' THEN NULL WHEN json_type(j, '$."length"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."length"')) AS DOUBLE) END AS "length",
        CASE WHEN json_type(j, '$."level"') IS NULL OR json_type(j, '$."level"') = 'NULL' THEN NULL ELSE json_extract_string(j, '$."level"') END AS "level",
        CASE WHEN json_type(j, '$."location"') IS NULL OR json_type(j, '$."location"') = 'NULL' THEN NULL ELSE json_extract_string(j, '$."location"') END AS "location",
        CASE WHEN json_type(j, '$."method"') IS NULL OR json_type(j, '$."method"') = 'NULL' THEN NULL ELSE json_extract_string(j, '$."method"') END AS "method",
        CASE WHEN json_type(j, '$."page"') IS NULL OR json_type(j, '$."page"') = 'NULL' THEN NULL ELSE json_extract_string(j, '$."page"') END AS "page",
        CASE WHEN json_type(j, '$."registration"') IS NULL OR json_type(j, '$."registration"') = 'NULL' THEN NULL WHEN json_type(j, '$."registration"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$."registration"') AS DOUBLE) WHEN json_type(j, '$."registration"') = 'VARCHAR' AND json_extract_string(j, '$."registration"') = '' THEN NULL WHEN json_type(j, '$."registration"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."registration"')) AS DOUBLE) END AS "registration",
        CASE WHEN json_type(j, '$."sessionId"') IS NULL OR json_type(j, '$."sessionId"') = 'NULL' THEN NULL WHEN json_type(j, '$."sessionId"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."sessionId"') AS INTEGER) WHEN json_type(j, '$."sessionId"') = 'VARCHAR' AND json_extract_string(j, '$."sessionId"') = '' THEN NULL WHEN json_type(j, '$."sessionId"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."sessionId"')) AS INTEGER) END AS "sessionId",
        CASE WHEN json_type(j, '$."song"') IS NULL OR json_type(j, '$."song"') = 'NULL' THEN NULL ELSE json_extract_string(j, '$."song"') END AS "song",
        CASE WHEN json_type(j, '$."status"') IS NULL OR json_type(j, '$."status"') = 'NULL' THEN NULL WHEN json_type(j, '$."status"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."status"') AS INTEGER) WHEN json_type(j, '$."status"') = 'VARCHAR' AND json_extract_string(j, '$."status"') = '' THEN NULL WHEN json_type(j, '$."status"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."status"')) AS INTEGER) END AS "status",
        CASE WHEN json_type(j, '$."ts"') IS NULL OR json_type(j, '$."ts"') = 'NULL' THEN NULL WHEN json_type(j, '$."ts"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."ts"') AS BIGINT) WHEN json_type(j, '$."ts"') = 'VARCHAR' AND json_extract_string(j, '$."ts"') = '' THEN NULL WHEN json_type(j, '$."ts"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."ts"')) AS BIGINT) END AS "ts",
        CASE WHEN json_type(j, '$."userAgent"') IS NULL OR json_type(j, '$."userAgent"') = 'NULL' THEN NULL ELSE json_extract_string(j, '$."userAgent"') END AS "userAgent",
        CASE WHEN json_type(j, '$."userId"') IS NULL OR json_type(j, '$."userId"') = 'NULL' THEN NULL WHEN json_type(j, '$."userId"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."userId"') AS INTEGER) WHEN json_type(j, '$."userId"') = 'VARCHAR' AND json_extract_string(j, '$."userId"') = '' THEN NULL WHEN json_type(j, '$."userId"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."userId"')) AS INTEGER) END AS "userId",
        NOT ((json_type(j, '$."artist"') IS NOT NULL AND json_type(j, '$."artist"') IN ('OBJECT', 'ARRAY')) OR (json_type(j, '$."auth"') IS NOT NULL AND json_type(j, '$."auth"') IN ('OBJECT', 'ARRAY')) OR (json_type(j, '$."firstName"') IS NOT NULL AND json_type(j, '$."firstName"') IN ('OBJECT', 'ARRAY')) OR (json_type(j, '$."gender"') IS NOT NULL AND json_type(j, '$."gender"') IN ('OBJECT', 'ARRAY')) OR (json_type(j, '$."itemInSession"') IS NOT NULL AND json_type(j, '$."itemInSession"') <> 'NULL' AND NOT (json_type(j, '$."itemInSession"') = 'VARCHAR' AND json_extract_string(j, '$."itemInSession"') = '') AND (CASE WHEN json_type(j, '$."itemInSession"') IS NULL OR json_type(j, '$."itemInSession"') = 'NULL' THEN NULL WHEN json_type(j, '$."itemInSession"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."itemInSession"') AS INTEGER) WHEN json_type(j, '$."itemInSession"') = 'VARCHAR' AND json_extract_string(j, '$."itemInSession"') = '' THEN NULL WHEN json_type(j, '$."itemInSession"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."itemInSession"')) AS INTEGER) END) IS NULL) OR (json_type(j, '$."lastName"') IS NOT NULL AND json_type(j, '$."lastName"') IN ('OBJECT', 'ARRAY')) OR (json_type(j, '$."length"') IS NOT NULL AND json_type(j, '$."length"') <> 'NULL' AND NOT (json_type(j, '$."length"') = 'VARCHAR' AND json_extract_string(j, '$."length"') = '') AND (CASE WHEN json_type(j, '$."length"') IS NULL OR json_type(j, '$."length"') = 'NULL' THEN NULL WHEN json_type(j, '$."length"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$."length"') AS DOUBLE) WHEN json_type(j, '$."length"') = 'VARCHAR' AND json_extract_string(j, '$."length"') = '' THEN NULL WHEN json_type(j, '$."length"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."length"')) AS DOUBLE) END) IS NULL) OR (json_type(j, '$."level"') IS NOT NULL AND json_type(j, '$."level"') IN ('OBJECT', 'ARRAY')) OR (json_type(j, '$."location"') IS NOT NULL AND json_type(j, '$."location"') IN ('OBJECT', 'ARRAY')) OR (json_type(j, '$."method"') IS NOT NULL AND json_type(j, '$."method"') IN ('OBJECT', 'ARRAY')) OR (json_type(j, '$."page"') IS NOT NULL AND json_type(j, '$."page"') IN ('OBJECT', 'ARRAY')) OR (json_type(j, '$."registration"') IS NOT NULL AND json_type(j, '$."registration"') <> 'NULL' AND NOT (json_type(j, '$."registration"') = 'VARCHAR' AND json_extract_string(j, '$."registration"') = '') AND (CASE WHEN json_type(j, '$."registration"') IS NULL OR json_type(j, '$."registration"') = 'NULL' THEN NULL WHEN json_type(j, '$."registration"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$."registration"') AS DOUBLE) WHEN json_type(j, '$."registration"') = 'VARCHAR' AND json_extract_string(j, '$."registration"') = '' THEN NULL WHEN json_type(j, '$."registration"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."registration"')) AS DOUBLE) END) IS NULL) OR (json_type(j, '$."sessionId"') IS NOT NULL AND json_type(j, '$."sessionId"') <> 'NULL' AND NOT (json_type(j, '$."sessionId"') = 'VARCHAR' AND json_extract_string(j, '$."sessionId"') = '') AND (CASE WHEN json_type(j, '$."sessionId"') IS NULL OR json_type(j, '$."sessionId"') = 'NULL' THEN NULL WHEN json_type(j, '$."sessionId"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."sessionId"') AS INTEGER) WHEN json_type(j, '$."sessionId"') = 'VARCHAR' AND json_extract_string(j, '$."sessionId"') = '' THEN NULL WHEN json_type(j, '$."sessionId"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."sessionId"')) AS INTEGER) END) IS NULL) OR (json_type(j, '$."song"') IS NOT NULL AND json_type(j, '$."song"') IN ('OBJECT', 'ARRAY')) OR (json_type(j, '$."status"') IS NOT NULL AND json_type(j, '$."status"') <> 'NULL' AND NOT (json_type(j, '$."status"') = 'VARCHAR' AND json_extract_string(j, '$."status"') = '') AND (CASE WHEN json_type(j, '$."status"') IS NULL OR json_type(j, '$."status"') = 'NULL' THEN NULL WHEN json_type(j, '$."status"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."status"') AS INTEGER) WHEN json_type(j, '$."status"') = 'VARCHAR' AND json_extract_string(j, '$."status"') = '' THEN NULL WHEN json_type(j, '$."status"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."status"')) AS INTEGER) END) IS NULL) OR (json_type(j, '$."ts"') IS NOT NULL AND json_type(j, '$."ts"') <> 'NULL' AND NOT (json_type(j, '$."ts"') = 'VARCHAR' AND json_extract_string(j, '$."ts"') = '') AND (CASE WHEN json_type(j, '$."ts"') IS NULL OR json_type(j, '$."ts"') = 'NULL' THEN NULL WHEN json_type(j, '$."ts"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."ts"') AS BIGINT) WHEN json_type(j, '$."ts"') = 'VARCHAR' AND json_extract_string(j, '$."ts"') = '' THEN NULL WHEN json_type(j, '$."ts"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."ts"')) AS BIGINT) END) IS NULL) OR (json_type(j, '$."userAgent"') IS NOT NULL AND json_type(j, '$."userAgent"') IN ('OBJECT', 'ARRAY')) OR (json_type(j, '$."userId"') IS NOT NULL AND json_type(j, '$."userId"') <> 'NULL' AND NOT (json_type(j, '$."userId"') = 'VARCHAR' AND json_extract_string(j, '$."userId"') = '') AND (CASE WHEN json_type(j, '$."userId"') IS NULL OR json_type(j, '$."userId"') = 'NULL' THEN NULL WHEN json_type(j, '$."userId"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$."userId"') AS INTEGER) WHEN json_type(j, '$."userId"') = 'VARCHAR' AND json_extract_string(j, '$."userId"') = '' THEN NULL WHEN json_type(j, '$."userId"') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$."userId"')) AS INTEGER) END) IS NULL)) AS good
    FROM (SELECT path, line_no, line AS t, CASE WHEN CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END THEN CAST(line AS JSON) END AS j
          FROM log_files WHERE NOT regexp_full_match(line, '\s*')) raw
    WHERE j IS NOT NULL
    UNION ALL
    SELECT path, line_no, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, false
    FROM log_files WHERE NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
      AND NOT regexp_full_match(line, '\s*')
),
parsed_songs AS (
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
      
),
staged_events AS (SELECT "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId" FROM parsed_log WHERE good),
staged_songs AS (SELECT "artist_id", "artist_latitude", "artist_location", "artist_longitude", "artist_name", "duration", "num_songs", "song_id", "title", "year" FROM parsed_songs WHERE good),
plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM staged_events
    WHERE auth = 'Logged In' AND length > 0
),
names AS (SELECT DISTINCT artist AS name FROM plays),
details AS (
    SELECT artist_name, max(artist_location) AS location, max(artist_latitude) AS latitude,
           max(artist_longitude) AS longitude
    FROM staged_songs GROUP BY artist_name
),
artists AS (
    SELECT CAST(row_number() OVER (ORDER BY name DESC NULLS FIRST) AS INTEGER) AS artist_id,
           name, location, latitude, longitude
    FROM names LEFT JOIN details ON names.name = details.artist_name
),
versions AS (
    SELECT title AS c_title, artist_name AS c_artist, nullif(year, 0) AS year, duration
    FROM staged_songs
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
SELECT plays.sessionId AS session_id, plays.itemInSession AS songplay_id, plays.start_time,
       artists.artist_id, songs.song_id, plays.userId AS user_id, plays.level, plays.location,
       plays.userAgent AS user_agent
FROM plays
LEFT JOIN artists ON plays.artist = artists.name
LEFT JOIN songs ON plays.song = songs.title AND artists.artist_id = songs.artist_id
