-- Every archived record of the luxmeter topic, unchanged.
SELECT record_id, topic, topic_partition, topic_offset, msg_key, msg_value, broker_ts FROM feed_messages WHERE topic = 'luxmeter'
