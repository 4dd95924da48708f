-- Closed one-hour windows (end at or before the last delivery minus one hour)
-- of each signature's first delivery; failed = first delivery carried an error.
WITH f AS (
  SELECT signature, received_at, err,
         row_number() OVER (PARTITION BY signature ORDER BY received_at, err IS NULL, err) AS rn
  FROM log_notifications),
firsts AS (SELECT * FROM f WHERE rn = 1),
w AS (SELECT max(received_at) - INTERVAL 1 HOUR AS wm FROM log_notifications)
SELECT timezone('UTC', date_trunc('hour', received_at)) AS window_start,
       count(*) AS notified, count(err) AS failed
FROM firsts, w
WHERE date_trunc('hour', received_at) + INTERVAL 1 HOUR <= w.wm
GROUP BY 1
