SELECT CAST(make_timestamp((ts - ts % 1000) * 1000) AS DATE) AS day, page, count(*) AS events,
       count(DISTINCT userId) AS users
FROM listen_events
WHERE page IN ('Upgrade', 'Submit Upgrade', 'Downgrade', 'Submit Downgrade', 'Cancel',
               'Cancellation Confirmation')
GROUP BY ALL
