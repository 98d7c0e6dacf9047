-- Per topic: records, distinct (key, value) byte pairs, and resent copies.
SELECT topic, CAST(sum(n) AS BIGINT) AS messages, count(*) AS distinct_messages,
       CAST(sum(n) - count(*) AS BIGINT) AS resent
FROM (SELECT topic, msg_key, msg_value, count(*) AS n FROM feed_messages GROUP BY topic, msg_key, msg_value) p
GROUP BY topic
