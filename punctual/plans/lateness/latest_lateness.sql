-- uses: scored_pings
SELECT ping_id, vehicle_id, trip_id, route_id, received_at,
       round(actual_fraction, 4) AS actual_fraction,
       timezone('America/Los_Angeles', due_on_clock) AS scheduled_at_actual, lateness_sec
FROM scored_pings ORDER BY received_at DESC, ping_id DESC LIMIT 20
