-- Reference result of the label_csv_points job, for DuckDB over the stored tables.
WITH latest AS (
  SELECT DISTINCT ON (file_name, line_no) l.file_name, l.line_no, l.line FROM point_lines l
  JOIN (SELECT file_name, max(loaded_at) AS m FROM point_lines GROUP BY file_name) t
    ON l.file_name = t.file_name AND l.loaded_at = t.m
),
seg AS (SELECT * FROM latest WHERE starts_with(file_name, 'points/cell_voltage/')),
fields AS (
  SELECT *, list_transform(string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',$', ''), ','),
                           lambda f: regexp_replace(f, '^[ \t]+|[ \t]+$', '', 'g')) AS flds FROM seg
),
parsed AS (
  SELECT file_name, line_no,
    len(flds) > 0 AND list_bool_and(list_transform(flds, lambda f: regexp_matches(f, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')))
      AND list_bool_and(list_transform(flds, lambda f: CASE WHEN regexp_matches(f, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN isfinite(CAST(f AS DOUBLE)) ELSE false END)) AS ok,
    list_transform(flds, lambda f: CASE WHEN regexp_matches(f, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(f AS DOUBLE) END) AS vals
  FROM fields
),
centres AS (
  SELECT DISTINCT ON (segment, cluster_id) segment, cluster_id, centre FROM start_centres
),
widths AS (SELECT segment, max(len(centre)) AS width FROM centres GROUP BY segment),
valid AS (SELECT file_name, line_no, vals AS features, 'cell_voltage' AS segment, row_number() OVER () AS rowid_
  FROM parsed WHERE ok AND len(vals) = (SELECT width FROM widths WHERE segment = 'cell_voltage')),
dists AS (
  SELECT v.*, c.cluster_id,
    list_sum(list_transform(range(len(v.features)), lambda i: (v.features[i + 1] - c.centre[i + 1]) * (v.features[i + 1] - c.centre[i + 1]))) AS sq
  FROM valid v JOIN centres c ON v.segment = c.segment
),
nearest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rowid_ ORDER BY sq, cluster_id) AS rn FROM dists) WHERE rn = 1
)
SELECT file_name, line_no, CAST(cluster_id AS INTEGER) AS cluster_id, sqrt(sq) AS distance FROM nearest
