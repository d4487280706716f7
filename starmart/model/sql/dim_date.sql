SELECT strftime(full_date, '%Y%m%d')::INT AS date_id, full_date,
       year(full_date)::INT AS year, month(full_date)::INT AS month, day(full_date)::INT AS day,
       quarter(full_date)::INT AS quarter, (dayofweek(full_date) + 1)::INT AS weekday,
       weekofyear(full_date)::INT AS week_of_year
FROM (SELECT DISTINCT order_purchase_timestamp::DATE AS full_date FROM clean_orders)
