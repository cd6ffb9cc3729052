-- Every message row delivered once, unchanged.
SELECT message_id, queue_name, body, sent_at FROM queue_messages
