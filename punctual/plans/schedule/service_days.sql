WITH covered AS (
    SELECT *, start_date + unnest(range(end_date - start_date + 1))::INTEGER AS service_date
    FROM calendar
), added AS (
    SELECT service_id, date AS service_date FROM calendar_dates WHERE exception_type = 1
), running AS (
    SELECT service_id, service_date FROM covered
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)]
    EXCEPT SELECT service_id, date FROM calendar_dates WHERE exception_type = 2
    UNION SELECT * FROM added
)
SELECT trip_id, service_date, route_id, service_id, added.service_id IS NOT NULL AS is_added
FROM trips JOIN running USING (service_id) LEFT JOIN added USING (service_id, service_date)
