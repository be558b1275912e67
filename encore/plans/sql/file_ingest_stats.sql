WITH parsed AS (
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
totals AS (
    SELECT path, count(*) AS lines, count(*) FILTER (WHERE regexp_full_match(line, '\s*')) AS blank_lines
    FROM log_files GROUP BY path
),
staged AS (
    SELECT path,
           count(*) FILTER (WHERE NOT good) AS bad_lines,
           count(*) FILTER (WHERE good) AS staged_rows,
           count(*) FILTER (WHERE good AND auth = 'Logged In' AND length > 0) AS plays,
           min(ts) FILTER (WHERE good) AS min_ts,
           max(ts) FILTER (WHERE good) AS max_ts,
           count(*) FILTER (WHERE good AND CAST(make_timestamp((ts - ts % 1000) * 1000) AS DATE)
               < CAST(regexp_extract(path, '(\d{4}-\d{2}-\d{2})', 1) AS DATE)) AS late_lines
    FROM parsed GROUP BY path
)
SELECT t.path, t.lines, t.blank_lines, coalesce(s.bad_lines, 0) AS bad_lines,
       coalesce(s.staged_rows, 0) AS staged_rows, coalesce(s.plays, 0) AS plays, s.min_ts, s.max_ts,
       coalesce(s.late_lines, 0) AS late_lines
FROM totals t LEFT JOIN staged s ON t.path = s.path
