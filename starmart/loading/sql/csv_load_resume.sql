SELECT file_name, CASE WHEN row_number() OVER (ORDER BY file_name) <= count(*) OVER () // 2 THEN 1 ELSE 2 END AS run_no,
       loaded, rejected
FROM judged_files
WHERE table_name = 'fact_orders'
