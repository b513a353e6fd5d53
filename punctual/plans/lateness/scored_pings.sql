-- uses: located_pings, ping_brackets
SELECT p.*,
       prev_arrival * 1000000::BIGINT + (
           (p.actual_fraction - prev_frac) / (next_frac - prev_frac)
           * ((next_arrival::BIGINT - prev_arrival) * 1000000)
       )::BIGINT AS scheduled_us,
       service_date + to_microseconds(scheduled_us) AS due_on_clock,
       received_us - epoch_us(timezone('America/Los_Angeles', due_on_clock)) AS lateness_us,
       lateness_us / 1e6 AS lateness_sec
FROM located_pings p JOIN ping_brackets USING (ping_id)
WHERE prev_frac IS NOT NULL AND next_frac IS NOT NULL
