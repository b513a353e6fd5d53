-- Metres on the WGS84 ellipsoid: the arc on the auxiliary sphere, integrated by Simpson's rule.
-- uses: shape_segments
WITH RECURSIVE reduced AS (
    SELECT shape_id, 1 / 298.257223563e0 AS f, radians(dx) AS gap,
           atan((1 - f) * tan(radians(y0))) AS u0, atan((1 - f) * tan(radians(y1))) AS u1
    FROM shape_segments
), solved AS (
    SELECT *, 0 AS pass, 0e0 AS arc, 0e0 AS cos2_az, 0e0 AS cos_mid, gap AS lam FROM reduced
    UNION ALL
    SELECT shape_id, f, gap, u0, u1, pass + 1, s, c2, cm,
           gap + (1 - c) * f * sin_az * (s + c * sin(s) * (cm + c * cos(s) * (2 * cm * cm - 1)))
    FROM (
        SELECT *,
               atan2(
                   sqrt(pow(cos(u1) * sin(lam), 2)
                        + pow(cos(u0) * sin(u1) - sin(u0) * cos(u1) * cos(lam), 2)),
                   sin(u0) * sin(u1) + cos(u0) * cos(u1) * cos(lam)
               ) AS s,
               if(s = 0, 0, cos(u0) * cos(u1) * sin(lam) / sin(s)) AS sin_az,
               1 - sin_az * sin_az AS c2,
               if(c2 <= 0, 0, cos(s) - 2 * sin(u0) * sin(u1) / c2) AS cm,
               f / 16 * c2 * (4 + f * (4 - 3 * c2)) AS c
        FROM solved WHERE pass < 8
    )
)
SELECT shape_id,
       sum(6378137 * (1 - f) * arc / 192 * list_sum([
           CASE WHEN i IN (0, 64) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
           * sqrt(1 + cos2_az * (pow(1 - f, -2) - 1) * pow(
               sin(acos(greatest(-1, least(1, cos_mid))) / 2 + arc * (i / 64 - 0.5)), 2))
           FOR i IN range(65)
       ])) AS length_m
FROM solved WHERE pass = 8
GROUP BY shape_id
