WITH seen AS (
  SELECT signature, slot, true AS listed, false AS notified, false AS landed FROM raw_signatures
  UNION ALL SELECT signature, slot, false, true, false FROM log_notifications
  UNION ALL SELECT signature, slot, false, false, true FROM raw_transactions
), merged AS (
  SELECT signature, min(slot) AS slot, bool_or(listed) AS listed, bool_or(notified) AS notified, bool_or(landed) AS landed
  FROM seen GROUP BY signature
), live AS (SELECT min(slot) AS first_slot, max(slot) AS last_slot FROM log_notifications)
SELECT signature, slot, listed, notified, landed
FROM merged, live
WHERE NOT listed OR NOT landed OR (NOT notified AND slot BETWEEN first_slot AND last_slot)
