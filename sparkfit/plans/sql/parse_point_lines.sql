-- Reference result of the parse_point_lines job, for DuckDB over the stored tables.
WITH latest AS (
  SELECT DISTINCT ON (file_name, line_no) l.file_name, l.line_no, l.line FROM point_lines l
  JOIN (SELECT file_name, max(loaded_at) AS m FROM point_lines GROUP BY file_name) t
    ON l.file_name = t.file_name AND l.loaded_at = t.m
),
fields AS (
  SELECT *, list_transform(string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',$', ''), ','),
                           lambda f: regexp_replace(f, '^[ \t]+|[ \t]+$', '', 'g')) AS flds FROM latest
),
parsed AS (
  SELECT file_name, line_no,
    len(flds) > 0 AND list_bool_and(list_transform(flds, lambda f: regexp_matches(f, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')))
      AND list_bool_and(list_transform(flds, lambda f: CASE WHEN regexp_matches(f, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN isfinite(CAST(f AS DOUBLE)) ELSE false END)) AS ok,
    list_transform(flds, lambda f: CASE WHEN regexp_matches(f, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(f AS DOUBLE) END) AS vals
  FROM fields
),
widths AS (SELECT file_name, len(vals) AS w, count(*) AS c FROM parsed WHERE ok GROUP BY ALL),
mode AS (SELECT file_name, arg_min(w, (-c, w)) AS mw FROM widths GROUP BY file_name)
SELECT p.file_name, p.line_no, coalesce(p.ok AND len(p.vals) = m.mw, false) AS ok,
  CASE WHEN coalesce(p.ok AND len(p.vals) = m.mw, false) THEN p.vals END AS features
FROM parsed p LEFT JOIN mode m ON p.file_name = m.file_name
