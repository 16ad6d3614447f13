-- Text timestamps of eligible rows; fractions beyond microseconds are cut.
WITH t AS (
  SELECT DISTINCT txn_timestamp_cdate AS raw, trim(txn_timestamp_cdate, {WS}) AS t FROM txn_messages
  WHERE source_business_date IS NOT NULL AND trim(status, {WS}) = 'PROCESSED'
    AND trim(txn_rule_code, {WS}) IN ('51','51E','34','64','64C','50','80','80E','80U','80V','80W','58','74','CE','PC')
    AND txn_timestamp_cdate IS NOT NULL)
SELECT raw, strptime(substr(t, 1, 19), '%Y-%m-%d-%H.%M.%S')
            + to_microseconds(CAST(rpad(coalesce(nullif(substr(t, 21, 6), ''), '0'), 6, '0') AS BIGINT)) AS value
FROM t
