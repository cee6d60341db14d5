-- Events shaped into post records, with UTC epoch seconds.
SELECT CAST(event_id AS VARCHAR) AS id, CAST(user_id AS VARCHAR) AS user, props AS text,
       event_type AS platform, epoch_us(ts) / 1e6 AS timestamp
FROM events
