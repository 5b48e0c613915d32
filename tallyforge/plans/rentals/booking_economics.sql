SELECT booking_id,
       (booking_dest_date::DATE - booking_dep_date::DATE + 1)::INT AS trip_days,
       booking_price / nullif(trip_days, 0) AS price_per_day,
       booking_price + travel_insurance_price + deductible_insurance_price AS transaction_value,
       supplier_commission + travel_insurance_commission + deductible_insurance_commission AS net_revenue,
       booking_is_cancelled IS FALSE AS is_departure
FROM (SELECT DISTINCT * FROM bookings)
