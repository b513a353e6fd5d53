SELECT lag(received_at) OVER polls AS gap_start, received_at AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_sec,
       lag(count(*)) OVER polls AS pings_before, count(*) AS pings_after
FROM vehicle_positions GROUP BY received_at
WINDOW polls AS (ORDER BY received_at)
QUALIFY gap_sec > 90
