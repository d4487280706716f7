-- The headers and non-blank lines of loadable files. Fields are unquoted and nulled; broken quoting gives no list.
SELECT table_name, file_name, line_no, line_text, is_header,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           CASE WHEN field NOT IN ('', 'NULL', 'null') THEN field END
           FOR field IN [
               CASE WHEN starts_with(written, '"') THEN replace(written[2:-2], '""', '"') ELSE written END
               FOR written IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ]
       ] END AS fields
FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header FROM staged_lines)
JOIN stage_list USING (file_name)
WHERE table_name IS NOT NULL AND (is_header OR NOT regexp_full_match(line_text, ' *'))
