WITH plays AS (
    SELECT *, make_timestamp((ts - ts % 1000) * 1000) AS start_time
    FROM listen_events
    WHERE auth = 'Logged In' AND length > 0
),
coded AS (
    SELECT userId, unnest(list_distinct(list_filter(
        string_split(CASE WHEN strpos(location, ', ') > 0
                          THEN regexp_extract(location, '^.*, (.*)$', 1) END, '-'),
        lambda x: regexp_full_match(x, '[A-Z]{2}')))) AS state
    FROM plays
)
SELECT state, count(*) AS plays, count(DISTINCT userId) AS listeners FROM coded GROUP BY state
