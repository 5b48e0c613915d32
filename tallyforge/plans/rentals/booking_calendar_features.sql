SELECT booking_id, year(made)::INT AS created_year, month(made)::INT AS created_month,
       dayofyear(made)::INT AS day_of_year, (isodow(made) - 1)::INT AS weekday_number, isodow(made) > 5 AS is_weekend,
       strftime(made, '%d-%m-%Y') AS date_text, strftime(made, '%H:%M:%S') AS time_text,
       hour(made) + minute(made) / 60 AS decimal_hour,
       (4 * (year(made) - 2023) + quarter(made) - 1)::INT AS quarter_index,
       (epoch_us(booking_dep_date) - epoch_us(made)) // 1000000 AS lead_seconds
FROM (SELECT DISTINCT booking_id, booking_creation AS made, booking_dep_date FROM bookings)
