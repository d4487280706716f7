SELECT table_name, count(file_name) AS file_count,
       CASE WHEN sum(rejected) > 0 THEN 'aborted' ELSE 'loaded' END AS status,
       CASE WHEN sum(rejected) = 0 THEN sum(loaded) ELSE 0 END::BIGINT AS row_count
FROM (SELECT DISTINCT table_name FROM warehouse_columns)
LEFT JOIN (SELECT * FROM judged_files WHERE regexp_full_match(file_name, table_name || '_\d+\.csv')) USING (table_name)
GROUP BY table_name
