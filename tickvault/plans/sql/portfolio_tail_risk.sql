-- What the holdings of 2024-12-31 would lose on the worst twentieth of the days of the year before.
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
), holdings AS (
    SELECT p.simbolo, p.position * b.price * CASE WHEN l.currency = 'USD' THEN 1.0 ELSE r.usd END AS value_usd
    FROM (SELECT simbolo, sum(q) AS position FROM counted WHERE day <= DATE '2024-12-31' GROUP BY simbolo) p
    JOIN (SELECT simbolo, arg_max("Close", data) AS price FROM bars WHERE data <= DATE '2024-12-31' GROUP BY simbolo) b
        USING (simbolo)
    JOIN listings l USING (simbolo)
    LEFT JOIN (SELECT currency, usd FROM fx_quotes
               WHERE usd > 0 AND isfinite(usd) AND quoted_at < TIMESTAMP '2025-01-01'
               QUALIFY row_number() OVER (PARTITION BY currency ORDER BY quoted_at DESC, quote_id DESC) = 1) r
        USING (currency)
    WHERE p.position <> 0 AND (l.currency = 'USD' OR r.usd IS NOT NULL)
), returns AS (
    SELECT simbolo, data, "Close" / lag("Close") OVER (PARTITION BY simbolo ORDER BY data) - 1 AS ret FROM bars
), losses AS (
    SELECT r.data, h.simbolo, -(h.value_usd * r.ret) AS loss
    FROM returns r JOIN holdings h USING (simbolo)
    WHERE r.ret IS NOT NULL AND r.data > DATE '2023-12-31' AND r.data <= DATE '2024-12-31'
), scenarios AS (
    SELECT data, sum(loss) AS loss FROM losses GROUP BY data
), tail AS (
    SELECT * FROM scenarios
    QUALIFY row_number() OVER (ORDER BY loss DESC, data DESC) <= ceil(count(*) OVER () * 5 / 100)
)
SELECT h.simbolo, h.value_usd,
       CASE WHEN (SELECT count(*) FROM tail) > 0 THEN
           coalesce((SELECT sum(l.loss) FROM losses l JOIN tail USING (data) WHERE l.simbolo = h.simbolo), 0.0)
           / (SELECT count(*) FROM tail) END AS tail_loss,
       (SELECT avg(loss) FROM tail) AS portfolio_tail_loss, (SELECT min(loss) FROM tail) AS threshold
FROM holdings h
