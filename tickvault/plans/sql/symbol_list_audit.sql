-- Every symbol list line with its stripped symbol and whether it is kept, padded, blank or repeated.
WITH stripped AS (
    SELECT line_no, line, regexp_replace(line, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS simbolo FROM symbol_lines
)
SELECT line_no, simbolo,
       CASE WHEN simbolo = '' THEN 'blank'
            WHEN row_number() OVER (PARTITION BY simbolo ORDER BY line_no) > 1 THEN 'duplicate'
            WHEN line <> simbolo THEN 'padded'
            ELSE 'ok' END AS status
FROM stripped
