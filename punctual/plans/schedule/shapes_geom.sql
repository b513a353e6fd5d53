-- uses: shape_segments, shape_lengths
SELECT shape_id, count(*)::INTEGER AS n_points,
       arg_min(x0, seq) AS start_lon, arg_min(y0, seq) AS start_lat,
       arg_max(x0, seq) AS end_lon, arg_max(y0, seq) AS end_lat,
       length_m, start_lon = end_lon AND start_lat = end_lat AS is_closed
FROM shape_segments JOIN shape_lengths USING (shape_id)
GROUP BY shape_id, length_m
