-- Daily P&L of holdings marked at the latest close, per symbol and per day.
WITH typed AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data,
           "Date", simbolo,
           CASE WHEN CAST("Open" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Open" END AS "Open",
           CASE WHEN CAST("High" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "High" END AS "High",
           CASE WHEN CAST("Low" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Low" END AS "Low",
           CASE WHEN CAST("Close" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Close" END AS "Close",
           "Volume", "Dividends", fetched_at
    FROM price_feed
), bars AS (
    SELECT * FROM typed
    WHERE data IS NOT NULL AND simbolo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY data, simbolo
                               ORDER BY fetched_at DESC NULLS LAST, "Close" DESC NULLS LAST,
                                        "High" DESC NULLS LAST, "Low" DESC NULLS LAST,
                                        "Open" DESC NULLS LAST, "Volume" DESC NULLS LAST,
                                        "Dividends" DESC NULLS LAST, "Date" DESC NULLS LAST) = 1
), signed AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data, simbolo,
           CASE lower(regexp_replace(actions, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))
                WHEN 'buy' THEN quantity WHEN 'sell' THEN -quantity END AS q
    FROM operacoes
    WHERE simbolo IS NOT NULL AND quantity IS NOT NULL
), counted AS (
    SELECT * FROM signed WHERE q IS NOT NULL AND data IS NOT NULL
),
history AS (
    SELECT b.data, b.simbolo, CAST(sum(c.q) AS BIGINT) AS position, b."Close"
    FROM bars b JOIN counted c ON c.simbolo = b.simbolo AND c.data <= b.data
    GROUP BY b.data, b.simbolo, b."Close"
), marked AS (
    SELECT *, last_value("Close" IGNORE NULLS) OVER (PARTITION BY simbolo ORDER BY data
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mark
    FROM history
), per AS (
    SELECT 'symbol' AS level, data, simbolo, position, mark,
           position * mark + 0.0 AS market_value,
           lag(position) OVER (PARTITION BY simbolo ORDER BY data)
             * (mark - lag(mark) OVER (PARTITION BY simbolo ORDER BY data)) + 0.0 AS pnl
    FROM marked
)
SELECT * FROM per
UNION ALL
SELECT 'total', data, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE),
       sum(market_value), sum(pnl)
FROM per GROUP BY data
