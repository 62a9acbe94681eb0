-- Ledger rows that cannot be priced: bad keys, or no bar for their symbol and day.
WITH bar_keys AS (
    SELECT DISTINCT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data, simbolo FROM price_feed
    WHERE simbolo IS NOT NULL
), trades AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS data,
           simbolo, actions, quantity
    FROM operacoes
)
SELECT t.data, t.simbolo, t.actions, t.quantity,
       CASE WHEN t.data IS NULL OR t.simbolo IS NULL THEN 'bad_key' ELSE 'no_bar' END AS reason
FROM trades t
WHERE t.data IS NULL OR t.simbolo IS NULL
   OR NOT EXISTS (SELECT 1 FROM bar_keys b WHERE b.data = t.data AND b.simbolo = t.simbolo)
