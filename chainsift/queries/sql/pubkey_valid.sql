-- Key texts: valid when 32 to 44 base58 characters.
WITH t AS (SELECT signature, any_value(transaction) AS tx FROM raw_transactions GROUP BY signature),
k AS (SELECT unnest(tx.message.accountKeys) AS k FROM t),
texts AS (
  SELECT pubkey AS text FROM raw_accounts UNION SELECT owner FROM raw_accounts
  UNION SELECT CASE WHEN k LIKE '{%' THEN json_extract_string(k, '$.pubkey') ELSE k END FROM k)
SELECT text, regexp_full_match(text, '[1-9A-HJ-NP-Za-km-z]{32,44}') AS valid FROM texts WHERE text IS NOT NULL
