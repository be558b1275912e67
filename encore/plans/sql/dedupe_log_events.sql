SELECT DISTINCT * FROM listen_events
