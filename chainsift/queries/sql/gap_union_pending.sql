-- Gap (listing below slot 311000000, oldest first) then queued notifications.
WITH l AS (SELECT signature, min(ord) AS ord, arg_min(slot, ord) AS slot FROM raw_signatures GROUP BY signature),
g AS (SELECT signature, row_number() OVER (ORDER BY ord DESC, signature) AS o FROM l WHERE slot < 311000000),
q AS (SELECT signature, min(epoch_us(received_at)) AS o FROM log_notifications
      WHERE received_at < TIMESTAMPTZ '2026-04-15 00:00:00+00' GROUP BY signature),
u AS (SELECT signature, 0 AS k, CAST(o AS DOUBLE) AS o, 'gap' AS origin FROM g
      UNION ALL
      SELECT signature, 1, CAST(o AS DOUBLE), 'queue' FROM q WHERE signature NOT IN (SELECT signature FROM g))
SELECT signature, row_number() OVER (ORDER BY k, o, signature) AS seq, origin FROM u
