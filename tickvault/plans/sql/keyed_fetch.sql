-- Per listed symbol: its latest payload, or why the fetch failed.
WITH listed AS (
    SELECT DISTINCT s AS simbolo
    FROM (SELECT regexp_replace(line, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS s
          FROM symbol_lines)
    WHERE s <> ''
), latest AS (
    SELECT ticker, fetched_at, payload FROM profile_feed
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT l.simbolo, p.fetched_at, p.payload,
       CASE WHEN p.ticker IS NULL THEN 'not_found'
            WHEN NOT (json_valid(p.payload) AND json_type(TRY_CAST(p.payload AS JSON)) = 'OBJECT')
                 THEN 'bad_payload' END AS error
FROM listed l LEFT JOIN latest p ON p.ticker = l.simbolo
