WITH RECURSIVE valid AS MATERIALIZED (
    SELECT * FROM stops WHERE abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
), links AS MATERIALIZED (
    SELECT a.stop_id AS member, b.stop_id AS neighbour
    FROM valid a JOIN valid b ON b.stop_lat BETWEEN a.stop_lat - 0.001 AND a.stop_lat + 0.001
    WHERE 2 * 6371008.8 * asin(sqrt(least(1,
        pow(sin(radians(b.stop_lat - a.stop_lat) / 2), 2)
        + cos(radians(a.stop_lat)) * cos(radians(b.stop_lat))
          * pow(sin(radians(b.stop_lon - a.stop_lon) / 2), 2)
    ))) <= 100
), connected (stop_id, member) AS (
    SELECT stop_id, stop_id FROM stops
    UNION
    SELECT stop_id, neighbour FROM connected JOIN links USING (member)
)
SELECT stop_id, min(member) AS cluster_id, count(*) AS cluster_size FROM connected GROUP BY stop_id
