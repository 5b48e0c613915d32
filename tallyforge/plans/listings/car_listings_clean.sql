WITH squeezed AS (
    SELECT listing_id, translate(price, ' $,', '') AS asked, replace(mileage, ' ', '') AS driven,
           replace(owners, ' ', '') AS owned,
           replace(replace(translate(depreciation, ' $,', ''), 'PaperValue:', ''), '/yr', '') AS lost,
           regexp_extract(replace(coe_left, ' ', ''), '^([0-9]{2}[A-Za-z]{3}[0-9]{2})(\(|$)', 1) AS registered,
           regexp_extract(replace(coe_left, ' ', ''), '(?s)\((.*)', 1) AS remaining,
           try_cast(regexp_extract(remaining, '([0-9]+)yr', 1) AS DOUBLE) AS whole_years,
           try_cast(regexp_extract(remaining, '([0-9]+)mth', 1) AS DOUBLE) / 12 AS part_year
    FROM car_listings
)
SELECT listing_id,
       try_cast(regexp_extract(asked, '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS price,
       coalesce(try_cast(regexp_extract(driven, '^[0-9]+(\.[0-9]+)?$') AS DOUBLE), 0) AS mileage,
       try_cast(regexp_extract(coalesce(owned, '0Owners'), '^([0-9]{1,9})Owners?$', 1) AS INT) AS owners,
       try_cast(regexp_extract(lost, '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS depreciation,
       try_strptime(registered, '%d%b%y')::DATE AS reg_date,
       coalesce(whole_years + part_year, whole_years, part_year) AS years_left
FROM squeezed
