"""DuckDB-dialect SQL fragments shared by reference queries.

Reference queries restate what a job returns in plain SQL over the same
tables, so tests can compare the Spark job with an independent engine.
"""

#: The white space set of ``loupe.functions.cells.WHITESPACE`` as a DuckDB expression.
WS_SQL = "chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

#: CSV cells of intake lines plus the file header and the validation outcome,
#: the same rules as ``loupe.sources.intake.classify_lines``.
INTAKE_CLASSIFIED_CTE = r"""
split AS (
  SELECT file_name, line_no, line, received_at,
         list_transform(regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*")?[^,]*)', 1),
           lambda c: trim(
             CASE WHEN regexp_full_match(c, '"(?:[^"]|"")*"[ \t\n\r\v\f]*')
                  THEN replace(rtrim(c, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))[2:-2], '""', '"') ELSE c END,
             chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS cells
  FROM intake_lines
),
hdr AS (SELECT file_name, cells AS header FROM split WHERE line_no = 1),
classified AS (
  SELECT s.*, h.header,
    CASE WHEN trim(s.line, chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 'blank'
         WHEN h.header IS NOT NULL AND s.cells = h.header THEN 'header'
         WHEN h.header IS NULL OR len(s.cells) <> len(h.header) THEN 'cell_count'
         WHEN NOT (regexp_full_match(s.cells[1], '[+-]?[0-9]+') AND TRY_CAST(s.cells[1] AS BIGINT) IS NOT NULL)
           THEN 'bad_row_id'
         WHEN NOT coalesce(list_bool_and(list_transform(s.cells[2:],
                lambda c: c = 'NA' OR c = '' OR coalesce(regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                                      AND isfinite(TRY_CAST(c AS DOUBLE)), false))), true)
           THEN 'bad_number'
         ELSE 'accepted' END AS status
  FROM split s LEFT JOIN hdr h USING (file_name)
),
accepted AS (
  SELECT file_name, line_no, received_at, header, cells,
         CAST(cells[1] AS BIGINT) AS row_id,
         CASE WHEN cells[2] IN ('NA', '') THEN -1.0 ELSE CAST(cells[2] AS DOUBLE) END AS label,
         list_transform(cells[3:], lambda c: CASE WHEN c IN ('NA', '') THEN -1.0 ELSE CAST(c AS DOUBLE) END) AS features
  FROM classified WHERE status = 'accepted'
)
"""
