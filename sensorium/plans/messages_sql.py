"""SQL (DuckDB dialect) stating the expected answers of the message-log reports, used to test them."""

TOPIC_MESSAGE_COUNT = """WITH p AS (
  SELECT topic, partition, "offset", count(*) AS deliveries, max(CAST(value IS NULL AS INT)) AS null_value
  FROM topic_records GROUP BY ALL
),
listed(topic) AS (VALUES ('sensores'), ('test_topic'))
SELECT l.topic, COALESCE(count(p.topic), 0) AS messages, CAST(COALESCE(sum(p.deliveries), 0) AS BIGINT) AS deliveries,
  CAST(COALESCE(sum(p.null_value), 0) AS BIGINT) AS null_values
FROM listed l LEFT JOIN p ON p.topic = l.topic GROUP BY l.topic"""

TOPIC_PARTITION_OFFSETS = """WITH p AS (
  SELECT topic, partition, "offset", count(*) AS deliveries, min(timestamp) AS ts FROM topic_records GROUP BY ALL
)
SELECT topic, partition, count(*) AS records, CAST(sum(deliveries) AS BIGINT) AS deliveries,
  CAST(sum(deliveries) - count(*) AS BIGINT) AS redelivered, min("offset") AS min_offset, max("offset") AS max_offset,
  max("offset") - min("offset") + 1 - count(*) AS missing, min(ts) AS first_ts, max(ts) AS last_ts
FROM p GROUP BY ALL"""

MESSAGE_COUNT_BY_KEY = """WITH p AS (
  SELECT topic, partition, "offset", any_value(key) AS key, count(*) AS deliveries FROM topic_records GROUP BY ALL
)
SELECT topic, decode(key) AS key, count(*) AS messages, CAST(sum(deliveries) AS BIGINT) AS deliveries
FROM p GROUP BY ALL"""

LATEST_MESSAGE_PER_KEY = """WITH l AS (
  SELECT decode(key) AS key, value, partition, "offset", timestamp FROM topic_records WHERE topic = 'test_topic'
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY timestamp DESC, partition DESC, "offset" DESC) = 1
)
SELECT key, decode(value) AS value, partition, "offset", timestamp FROM l WHERE value IS NOT NULL"""
