-- One row per message id; copies under one id are identical.
SELECT DISTINCT message_id, queue_name, body, sent_at FROM queue_messages
