-- Versions that first landed after a newer version of the same id.
WITH l AS (
  SELECT id, txn_last_update_timestamp AS version, min(ingest_ts) AS landed
  FROM txn_messages WHERE id IS NOT NULL AND txn_last_update_timestamp IS NOT NULL GROUP BY ALL),
p AS (
  SELECT a.id, a.version, a.landed, b.version AS nv, b.landed AS nl
  FROM l a JOIN l b ON a.id = b.id AND b.version > a.version AND b.landed < a.landed)
SELECT id, version, landed, max(nv) AS newer_version, arg_max(nl, nv) AS newer_landed FROM p GROUP BY ALL
