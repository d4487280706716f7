SELECT table_name, count(file_name) AS file_count,
       coalesce(sum(loaded), 0)::BIGINT AS loaded, coalesce(sum(rejected), 0)::BIGINT AS rejected
FROM (SELECT DISTINCT table_name FROM warehouse_columns)
LEFT JOIN judged_files USING (table_name)
GROUP BY table_name
