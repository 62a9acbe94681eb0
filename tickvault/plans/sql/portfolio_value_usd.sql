-- Daily value of the ledger's holdings per listing currency, by a table of all symbols on all days.
WITH typed AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data, simbolo, fetched_at, "Volume", "Dividends",
           CASE WHEN CAST("Open" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Open" END AS "Open",
           CASE WHEN CAST("High" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "High" END AS "High",
           CASE WHEN CAST("Low" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Low" END AS "Low",
           CASE WHEN CAST("Close" AS VARCHAR) LIKE '%nan%' THEN NULL ELSE "Close" END AS "Close"
    FROM price_feed
), chosen AS (
    SELECT * FROM typed WHERE data IS NOT NULL AND simbolo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY data, simbolo
                               ORDER BY fetched_at DESC, "Close" DESC NULLS LAST, "High" DESC NULLS LAST,
                                        "Low" DESC NULLS LAST, "Open" DESC NULLS LAST, "Volume" DESC NULLS LAST,
                                        "Dividends" DESC NULLS LAST) = 1
), bars AS (
    SELECT data, simbolo, "Close" FROM chosen WHERE "Close" > 0
), signed AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS day, simbolo,
           CASE lower(regexp_replace(actions, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))
                WHEN 'buy' THEN quantity WHEN 'sell' THEN -quantity END AS q
    FROM operacoes WHERE simbolo IS NOT NULL AND quantity IS NOT NULL
), counted AS (
    SELECT * FROM signed WHERE q IS NOT NULL AND day IS NOT NULL
), positions AS (
    SELECT d.data, c.simbolo, sum(c.q) AS position
    FROM (SELECT DISTINCT data FROM bars) d JOIN counted c ON c.day <= d.data
    GROUP BY ALL
), priced AS (
    SELECT p.data, p.position, b."Close" AS price, coalesce(l.currency, 'N/A') AS currency
    FROM positions p ASOF LEFT JOIN bars b ON b.simbolo = p.simbolo AND b.data <= p.data
    LEFT JOIN listings l ON l.simbolo = p.simbolo
), valued AS (
    SELECT data, currency, count(*) FILTER (position <> 0) AS holdings,
           count(*) FILTER (position <> 0 AND price IS NULL) AS unpriced,
           coalesce(sum(position * price), 0.0) AS value
    FROM priced GROUP BY ALL
), rates AS (
    SELECT currency, quoted_at, usd FROM fx_quotes WHERE usd > 0 AND isfinite(usd)
    QUALIFY row_number() OVER (PARTITION BY currency, quoted_at ORDER BY quote_id DESC) = 1
)
SELECT v.data, v.currency, v.holdings, v.unpriced, v.value,
       CASE WHEN v.currency = 'USD' THEN 1.0 ELSE r.usd END AS usd_rate,
       v.value * CASE WHEN v.currency = 'USD' THEN 1.0 ELSE r.usd END AS value_usd
FROM valued v ASOF LEFT JOIN rates r
     ON r.currency = v.currency AND r.quoted_at < CAST(v.data AS TIMESTAMP) + INTERVAL 1 DAY
