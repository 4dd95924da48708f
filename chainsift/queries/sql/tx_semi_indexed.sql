-- Notified signatures stored (landed below slot 310000000) or not.
SELECT DISTINCT n.signature,
       n.signature IN (SELECT signature FROM raw_transactions WHERE slot < 310000000) AS indexed
FROM log_notifications n
