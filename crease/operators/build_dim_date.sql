-- uses: warehouse
-- One row per distinct match date with calendar attributes.
SELECT full_date, CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
       CAST(isodow(full_date) - 1 AS SMALLINT) AS day_of_week, dayname(full_date) AS day_name,
       CAST(day(full_date) AS SMALLINT) AS day_of_month, CAST(month(full_date) AS SMALLINT) AS month_num,
       monthname(full_date) AS month_name, CAST(quarter(full_date) AS SMALLINT) AS quarter,
       CAST(year(full_date) AS SMALLINT) AS year, CAST(year(full_date) AS SMALLINT) AS season_year,
       isodow(full_date) >= 6 AS is_weekend
FROM dim_date
