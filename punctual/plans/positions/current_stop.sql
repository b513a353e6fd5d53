-- uses: located_pings, located_calls
SELECT ping_id, p.trip_id, c.stop_id, stop_sequence
FROM located_pings p
LEFT JOIN located_calls c ON c.trip_id = p.trip_id AND fraction <= actual_fraction
QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY fraction DESC, stop_sequence DESC) = 1
