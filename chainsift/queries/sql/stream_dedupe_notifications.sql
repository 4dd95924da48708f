-- One row per notified signature with its first delivery and delivery count
-- (equal delivery times: the one with an error text first).
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY signature ORDER BY received_at, err IS NULL, err) AS rn,
         count(*) OVER (PARTITION BY signature) AS deliveries
  FROM log_notifications)
SELECT signature, slot, err, timezone('UTC', received_at) AS first_received_at, deliveries
FROM r WHERE rn = 1
