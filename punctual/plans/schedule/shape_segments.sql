-- One row per vertex with the segment that starts there; a line's last segment has no length.
WITH ends AS (
    SELECT shape_id, shape_pt_sequence AS seq, shape_pt_lon AS x0, shape_pt_lat AS y0,
           lead(shape_pt_lon, 1, shape_pt_lon) OVER line AS x1,
           lead(shape_pt_lat, 1, shape_pt_lat) OVER line AS y1
    FROM shapes
    WHERE isfinite(shape_pt_lon) AND isfinite(shape_pt_lat)
    WINDOW line AS (PARTITION BY shape_id ORDER BY shape_pt_sequence)
), sized AS (
    SELECT *, x1 - x0 AS dx, y1 - y0 AS dy, sqrt(dx * dx + dy * dy) AS size,
           row_number() OVER (PARTITION BY shape_id ORDER BY seq) AS n
    FROM ends
), sizes AS (
    SELECT shape_id, list(size ORDER BY seq) AS in_order FROM sized GROUP BY shape_id
)
SELECT sized.*, coalesce(list_sum(in_order[:n - 1]), 0) AS size_before, list_sum(in_order) AS total
FROM sized JOIN sizes USING (shape_id)
