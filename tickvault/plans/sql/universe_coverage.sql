-- For every listed symbol: bar days, distinct prints, trade rows and a usable profile.
WITH listed AS (
    SELECT DISTINCT s AS simbolo
    FROM (SELECT regexp_replace(line, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS s FROM symbol_lines)
    WHERE s <> ''
), bar_days AS (
    SELECT simbolo, count(DISTINCT d) AS n FROM (SELECT simbolo, CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS d FROM price_feed)
    WHERE d IS NOT NULL GROUP BY simbolo
), ticks AS (
    SELECT simbolo, count(DISTINCT tick_id) AS n FROM price_ticks GROUP BY simbolo
), trades AS (
    SELECT simbolo, count(*) AS n FROM operacoes GROUP BY simbolo
), profiles AS (
    SELECT DISTINCT ticker FROM profile_feed
    WHERE json_valid(payload) AND json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
)
SELECT l.simbolo, coalesce(b.n, 0) AS bar_days, coalesce(t.n, 0) AS tick_count,
       coalesce(o.n, 0) AS trade_rows, p.ticker IS NOT NULL AS has_profile
FROM listed l
LEFT JOIN bar_days b ON b.simbolo = l.simbolo
LEFT JOIN ticks t ON t.simbolo = l.simbolo
LEFT JOIN trades o ON o.simbolo = l.simbolo
LEFT JOIN profiles p ON p.ticker = l.simbolo
