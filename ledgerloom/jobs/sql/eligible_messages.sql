-- Eligible message rows: processed status, a business date, one of the fifteen rule codes.
SELECT id, object_storage_id, txn_rule_code, ingest_ts
FROM txn_messages
WHERE source_business_date IS NOT NULL
  AND trim(status, {WS}) = 'PROCESSED'
  AND trim(txn_rule_code, {WS}) IN ('51','51E','34','64','64C','50','80','80E','80U','80V','80W','58','74','CE','PC')
