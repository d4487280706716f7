WITH places AS (
    SELECT zip, radians(median(geolocation_lat)) AS lat, radians(median(geolocation_lng)) AS lng
    FROM (
        SELECT geolocation_zip_code_prefix AS zip,
               try_cast(regexp_extract(COLUMNS('_(lat|lng)$'),
                   '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DOUBLE)
        FROM raw_geolocation
    )
    WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
    GROUP BY zip
)
SELECT (250 * floor(2 * 6371 * asin(sqrt(
           pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lng - a.lng) / 2), 2)
       )) / 250))::INT AS band_km,
       count(*) AS item_count, avg(freight_value::DECIMAL(18, 4)) AS avg_freight,
       avg(delivery_days) AS avg_delivery_days
FROM delivered_items
LEFT JOIN dim_seller USING (seller_id)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN places AS a ON a.zip = seller_zip_code_prefix
LEFT JOIN places AS b ON b.zip = customer_zip_code_prefix
GROUP BY 1
