"""SQL (DuckDB dialect) stating the expected answers of the CSV export checks, used to test them."""

from sensorium.functions.sensor_json import READING_FIELDS

_EXPECTED = "[" + ", ".join(f"'{f}'" for f in sorted(READING_FIELDS)) + "]"

_LINES = r"""l AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS text FROM sensor_csv_lines
),
h AS (
  SELECT path, text AS header, string_split(text, ',') AS fields FROM l WHERE line_no = 1
),
c AS (
  SELECT l.path, l.line_no, l.text, l.line_no > 1 AND l.text <> '' AS is_data,
    length(regexp_replace(l.text, '"[^"]*("|$)', '', 'g'))
      - length(replace(regexp_replace(l.text, '"[^"]*("|$)', '', 'g'), ',', '')) + 1 AS n_fields,
    length(regexp_replace(h.header, '"[^"]*("|$)', '', 'g'))
      - length(replace(regexp_replace(h.header, '"[^"]*("|$)', '', 'g'), ',', '')) + 1 AS header_fields
  FROM l JOIN h USING (path)
)"""

_VERDICT = f"""v AS (
  SELECT path,
    list_sort(list_filter({_EXPECTED}, lambda x: NOT list_contains(fields, x))) AS missing,
    list_sort(list_distinct(list_filter(fields, lambda x: NOT list_contains({_EXPECTED}, x)))) AS unknown,
    len(fields) AS n
  FROM h
)"""

CSV_HEADER_CHECK = f"""WITH {_LINES}, {_VERDICT}
SELECT path, n = 13 AND len(missing) = 0 AND len(unknown) = 0 AS ok, missing, unknown FROM v"""

CSV_ROW_SHAPE_CHECK = f"""WITH {_LINES}
SELECT path, line_no, CAST(n_fields AS INTEGER) AS fields, CAST(header_fields AS INTEGER) AS header_fields,
  CASE WHEN n_fields < header_fields THEN 'short' ELSE 'long' END AS status
FROM c WHERE is_data AND n_fields <> header_fields"""

CSV_FILE_REPORT = f"""WITH {_LINES}, {_VERDICT},
f AS (
  SELECT path, count(*) FILTER (WHERE is_data) AS data_lines,
    count(*) FILTER (WHERE is_data AND n_fields > header_fields) AS long_rows,
    count(*) FILTER (WHERE is_data AND n_fields < header_fields) AS short_rows
  FROM c GROUP BY path
),
r AS (
  SELECT f.*, CASE WHEN NOT (v.n = 13 AND len(v.missing) = 0 AND len(v.unknown) = 0) THEN 'bad_header'
                   WHEN long_rows > 0 THEN 'long_row' END AS reason
  FROM f JOIN v USING (path)
)
SELECT path, reason IS NULL AS accepted, reason, data_lines,
  CASE WHEN reason IS NULL THEN data_lines ELSE 0 END AS messages, short_rows
FROM r"""
