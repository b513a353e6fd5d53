-- Columns as name[:kind][!], where ! means required; the first key_size of a file are its key.
WITH files (file_no, file_name, key_size, declarations) AS (VALUES
    (1, 'agency.txt', 1, 'agency_id! agency_name! agency_url! agency_timezone! agency_lang
        agency_phone agency_fare_url agency_email'),
    (2, 'routes.txt', 1, 'route_id! agency_id! route_short_name route_long_name route_type:int!
        route_desc route_url route_color route_text_color'),
    (3, 'stops.txt', 1, 'stop_id! stop_name! stop_lat:double! stop_lon:double! stop_code stop_desc
        zone_id stop_url location_type:smallint parent_station wheelchair_boarding:smallint
        stop_timezone platform_code tts_stop_name'),
    (4, 'calendar.txt', 1, 'service_id! monday:boolean! tuesday:boolean! wednesday:boolean!
        thursday:boolean! friday:boolean! saturday:boolean! sunday:boolean! start_date:date!
        end_date:date!'),
    (5, 'calendar_dates.txt', 2, 'service_id! date:date! exception_type:smallint!'),
    (6, 'shapes.txt', 2, 'shape_id! shape_pt_sequence:int! shape_pt_lat:double! shape_pt_lon:double!
        shape_dist_traveled:double'),
    (7, 'trips.txt', 1, 'trip_id! route_id! service_id! trip_short_name trip_headsign
        direction_id:smallint block_id shape_id wheelchair_accessible:smallint drt_advance_book_min
        bikes_allowed:smallint peak_offpeak boarding_type'),
    (8, 'stop_times.txt', 2, 'trip_id! stop_sequence:int! stop_id! arrival_time:clock
        departure_time:clock timepoint:smallint shape_dist_traveled:double departure_buffer')
), listed AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT *, regexp_split_to_array(declarations, '\s+') AS items FROM files)
)
SELECT file_no, file_name, regexp_extract(item, '\w+') AS column_name,
       regexp_extract(item, ':(\w+)', 1) AS kind, suffix(item, '!') AS is_required,
       if(place <= key_size, place, NULL) AS key_place
FROM listed
