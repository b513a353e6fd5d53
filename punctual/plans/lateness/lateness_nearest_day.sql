-- uses: scored_pings
WITH shifted AS (
    SELECT *, unnest(if(start_date IS NULL, [-1, 0, 1], [0])) AS day_shift FROM scored_pings
), tried AS (
    SELECT ping_id, trip_id, service_date + day_shift AS service_date, day_shift,
           (received_us - epoch_us(
               timezone('America/Los_Angeles', due_on_clock + to_days(day_shift))
           )) / 1e6 AS lateness_sec
    FROM shifted
)
SELECT * FROM tried
QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY abs(lateness_sec), day_shift) = 1
