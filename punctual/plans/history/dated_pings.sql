SELECT *, timezone('America/Los_Angeles', received_at) AS local_time,
       local_time::DATE AS local_date, coalesce(start_date, local_date) AS service_date,
       epoch_us(received_at) AS received_us
FROM vehicle_positions
