-- The merge rule on raw messages: early messages as the target, all messages merged into it.
WITH red_all AS (
  SELECT id, txn_last_update_timestamp, ingest_ts, object_storage_id FROM txn_messages WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY txn_last_update_timestamp DESC NULLS LAST, ingest_ts DESC NULLS LAST) = 1),
red_early AS (
  SELECT id, txn_last_update_timestamp, ingest_ts, object_storage_id FROM txn_messages
  WHERE id IS NOT NULL AND ingest_ts < TIMESTAMP '2025-07-01'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY txn_last_update_timestamp DESC NULLS LAST, ingest_ts DESC NULLS LAST) = 1)
SELECT CASE WHEN s.txn_last_update_timestamp > t.txn_last_update_timestamp THEN s.id ELSE t.id END AS id,
       CASE WHEN s.txn_last_update_timestamp > t.txn_last_update_timestamp THEN s.txn_last_update_timestamp ELSE t.txn_last_update_timestamp END AS txn_last_update_timestamp,
       CASE WHEN s.txn_last_update_timestamp > t.txn_last_update_timestamp THEN s.ingest_ts ELSE t.ingest_ts END AS ingest_ts,
       CASE WHEN s.txn_last_update_timestamp > t.txn_last_update_timestamp THEN s.object_storage_id ELSE t.object_storage_id END AS object_storage_id
FROM red_early t LEFT JOIN red_all s ON t.id = s.id
UNION ALL
SELECT * FROM red_all s WHERE NOT EXISTS (SELECT 1 FROM red_early t WHERE t.id = s.id)
UNION ALL
SELECT id, txn_last_update_timestamp, ingest_ts, object_storage_id FROM txn_messages WHERE id IS NULL AND ingest_ts < TIMESTAMP '2025-07-01'
UNION ALL
SELECT id, txn_last_update_timestamp, ingest_ts, object_storage_id FROM txn_messages WHERE id IS NULL
