-- Each route's lateness in two ranges of service dates, scored in its agency's own time zone.
-- Percentiles are exact, and no task holds a route's pings: they are counted in bins of ten seconds,
-- and only the values in a bin that holds a percentile are ranked.
WITH zoned AS (
    SELECT route_id, agency_timezone,
           service_date(start_date, received_at, agency_timezone) AS day,
           unix_micros(received_at)
               - unix_micros(scheduled_instant(day, scheduled_us / 1e6, agency_timezone)) AS us
    FROM scored_pings JOIN route_zones USING (route_id)
), kept AS (
    -- Both uses read this one shuffle, so a ping is scored once. Spark splits a busy route.
    SELECT /*+ REBALANCE(route_id) */ route_id, agency_timezone, period, us
    FROM zoned LATERAL VIEW explode(array(
        if(day BETWEEN :before_first AND :before_last, 'before', NULL),
        if(day BETWEEN :after_first AND :after_last, 'after', NULL)
    )) AS period
    WHERE period IS NOT NULL AND abs(us) < 1800e6
), binned AS (
    -- If a bin could be null, the join below would filter one use of the shuffle and not the other.
    SELECT *, coalesce(us div 10000000, 0) AS bin FROM kept
), bins AS (
    SELECT route_id, agency_timezone, period, bin, count(*) AS in_bin,
           sum(count(*)) OVER (PARTITION BY route_id, period ORDER BY bin) AS so_far,
           sum(count(*)) OVER (PARTITION BY route_id, period) AS total
    FROM binned GROUP BY route_id, agency_timezone, period, bin
), wanted AS (
    -- The two ranks around each percentile, with their weights, in the bins that hold them.
    SELECT *, 1 - abs(rank - percent * (total - 1) / 100) AS weight
    FROM bins
    LATERAL VIEW explode(array(50, 95)) AS percent
    LATERAL VIEW explode(
        sequence(percent * (total - 1) div 100, (percent * (total - 1) + 99) div 100)
    ) AS rank
    WHERE rank BETWEEN so_far - in_bin AND so_far - 1
), counted AS (
    SELECT /*+ SHUFFLE_HASH(wanted) */ route_id, agency_timezone, period, percent, rank, weight,
           total, so_far - in_bin AS below, us, count(*) AS pings
    FROM binned JOIN wanted USING (route_id, agency_timezone, period, bin)
    GROUP BY ALL
), ranked AS (
    SELECT *, below
               + sum(pings) OVER (PARTITION BY route_id, period, percent, rank ORDER BY us) AS up_to
    FROM counted
)
SELECT route_id, agency_timezone,
       nvl(max(total) FILTER (WHERE period = 'before'), 0) AS pings_before,
       nvl(max(total) FILTER (WHERE period = 'after'), 0) AS pings_after,
       sum(weight * us / 1e6) FILTER (WHERE period = 'before' AND percent = 50) AS median_before_sec,
       sum(weight * us / 1e6) FILTER (WHERE period = 'after' AND percent = 50) AS median_after_sec,
       sum(weight * us / 1e6) FILTER (WHERE period = 'before' AND percent = 95) AS p95_before_sec,
       sum(weight * us / 1e6) FILTER (WHERE period = 'after' AND percent = 95) AS p95_after_sec,
       median_after_sec - median_before_sec AS median_change_sec
FROM ranked
WHERE rank BETWEEN up_to - pings AND up_to - 1
GROUP BY route_id, agency_timezone
