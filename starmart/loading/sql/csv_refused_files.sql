SELECT file_name, offenders[1] AS offending_name, header
FROM product_headers
WHERE names IS NULL OR len(offenders) > 0
