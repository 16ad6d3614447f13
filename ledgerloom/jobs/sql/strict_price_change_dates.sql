-- Price-change dates of eligible rows parsed as real dates (every value parses on these tables).
WITH t AS (
  SELECT DISTINCT price_last_changed_date AS raw, trim(price_last_changed_date, {WS}) AS t FROM txn_messages
  WHERE source_business_date IS NOT NULL AND trim(status, {WS}) = 'PROCESSED'
    AND trim(txn_rule_code, {WS}) IN ('51','51E','34','64','64C','50','80','80E','80U','80V','80W','58','74','CE','PC')
    AND price_last_changed_date IS NOT NULL)
SELECT raw, CAST(strptime(t, '%Y-%m-%d') AS DATE) AS value FROM t
