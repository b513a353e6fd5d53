-- uses: scored_pings
WITH zoned AS MATERIALIZED (
    SELECT * FROM scored_pings JOIN routes USING (route_id) JOIN agency USING (agency_id)
    WHERE agency_timezone IN (
        SELECT name FROM pg_timezone_names() WHERE regexp_full_match(name, 'UTC|.+/.+')
    )
), rescored AS (
    SELECT route_id, agency_id, agency_timezone,
           coalesce(start_date, timezone(agency_timezone, received_at)::DATE) AS day,
           received_us
               - epoch_us(timezone(agency_timezone, day + to_microseconds(scheduled_us))) AS us
    FROM zoned
)
SELECT * FROM rescored WHERE abs(us) < 1800e6
