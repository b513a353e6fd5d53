-- uses: scored_pings
SELECT ping_id, vehicle_id, trip_id, route_id, received_at, service_date, actual_fraction,
       scheduled_us / 1e6 AS scheduled_sec, lateness_sec
FROM scored_pings
