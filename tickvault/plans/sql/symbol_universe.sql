-- Distinct listed symbols: each line stripped of leading and trailing Unicode
-- whitespace, empty results dropped, case and inner characters kept.
SELECT DISTINCT s AS simbolo
FROM (SELECT regexp_replace(line, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS s
      FROM symbol_lines)
WHERE s <> ''
