-- Reference result of the scan_numeric_csv_strict job, for DuckDB over the stored tables.
WITH latest AS (
  SELECT DISTINCT ON (file_name, line_no) l.file_name, l.line_no, l.line FROM point_lines l
  JOIN (SELECT file_name, max(loaded_at) AS m FROM point_lines GROUP BY file_name) t
    ON l.file_name = t.file_name AND l.loaded_at = t.m
),
fields AS (SELECT file_name, line_no, list_transform(string_split(regexp_replace(line, ',+$', ''), ','),
  lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS flds FROM latest),
clean AS (SELECT file_name FROM fields GROUP BY file_name
  HAVING bool_and(list_bool_and(list_transform(flds, lambda x: coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))))
  AND min(len(flds)) = max(len(flds)))
SELECT line_no, list_transform(flds, lambda x: CAST(x AS DOUBLE)) AS features FROM fields
WHERE file_name = (SELECT min(file_name) FROM clean)
