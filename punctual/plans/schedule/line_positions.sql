-- Every position of a call or ping on its trip's shape, found by trying every segment.
-- uses: shape_segments, shape_lengths
WITH points AS (
    SELECT shape_id, stop_lon AS x, stop_lat AS y
    FROM stop_times JOIN stops USING (stop_id) JOIN trips USING (trip_id)
    UNION
    SELECT shape_id, vehicle_lon, vehicle_lat FROM vehicle_positions JOIN trips USING (trip_id)
), tried AS (
    SELECT *,
           if(size = 0, 0,
              greatest(0, least(1, ((x - x0) * dx + (y - y0) * dy) / (dx * dx + dy * dy)))) AS t,
           CASE t WHEN 0 THEN sqrt(pow(x - x0, 2) + pow(y - y0, 2))
                  WHEN 1 THEN sqrt(pow(x - x1, 2) + pow(y - y1, 2))
                  ELSE abs(((x - x0) + (x - x1)) * dy - ((y - y0) + (y - y1)) * dx) / (2 * size)
           END AS distance
    FROM points JOIN shape_segments USING (shape_id)
    WHERE isfinite(x) AND isfinite(y)
), nearest AS (
    SELECT shape_id, x, y,
           unnest(min({
               'distance': distance,
               'fraction': if(total = 0, 0, (size_before + t * size) / total),
               'lon': x0 + t * dx,
               'lat': y0 + t * dy
           }))
    FROM tried GROUP BY shape_id, x, y
)
SELECT shape_id, x, y, fraction, fraction * length_m AS distance_meters,
       2 * 6371008.8 * asin(sqrt(greatest(0, least(1,
           pow(sin(radians(lat - y) / 2), 2)
           + cos(radians(y)) * cos(radians(lat)) * pow(sin(radians(lon - x) / 2), 2)
       )))) AS offset_m
FROM nearest JOIN shape_lengths USING (shape_id)
