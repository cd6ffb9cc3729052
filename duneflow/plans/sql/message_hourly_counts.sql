-- Distinct messages per queue and UTC hour of the send time.
SELECT date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS window_start, queue_name,
       COUNT(DISTINCT message_id) AS messages
FROM queue_messages GROUP BY 1, 2
