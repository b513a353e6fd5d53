-- uses: file_records
SELECT source_name, snapshot_date, line_no,
       field['stop_id'] AS stop_id, field['stop_name'] AS stop_name,
       field['stop_lat']::DOUBLE AS stop_lat, field['stop_lon']::DOUBLE AS stop_lon,
       field['stop_code'] AS stop_code, field['stop_desc'] AS stop_desc,
       field['zone_id'] AS zone_id, field['stop_url'] AS stop_url,
       field['location_type']::SMALLINT AS location_type, field['parent_station'] AS parent_station,
       field['wheelchair_boarding']::SMALLINT AS wheelchair_boarding,
       field['stop_timezone'] AS stop_timezone, field['platform_code'] AS platform_code,
       field['tts_stop_name'] AS tts_stop_name
FROM file_records WHERE file_name = 'stops.txt'
