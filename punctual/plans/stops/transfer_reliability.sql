-- uses: observed_arrivals
WITH placed AS (
    SELECT *, coalesce(parent_station, stop_id) AS place_id
    FROM observed_arrivals JOIN stops USING (stop_id) WHERE abs(delay_sec) < 1800
)
SELECT place_id, a.route_id AS from_route_id, b.route_id AS to_route_id, count(*) AS connections,
       count(*) FILTER (b.observed_sec - a.observed_sec >= 60) AS made,
       made / connections AS made_share
FROM placed a JOIN placed b USING (place_id, service_date)
WHERE a.route_id <> b.route_id AND b.arrival_time - a.arrival_time BETWEEN 120 AND 600
GROUP BY 1, 2, 3
