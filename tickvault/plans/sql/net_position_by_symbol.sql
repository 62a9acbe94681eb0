-- Net shares per symbol: trimmed, case-insensitive 'buy' adds, 'sell' subtracts.
WITH t AS (
    SELECT simbolo, quantity, lower(regexp_replace(actions, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS side
    FROM operacoes WHERE simbolo IS NOT NULL AND quantity IS NOT NULL
)
SELECT simbolo,
       CAST(coalesce(sum(CASE WHEN side = 'buy' THEN quantity END), 0) AS BIGINT) AS bought,
       CAST(coalesce(sum(CASE WHEN side = 'sell' THEN quantity END), 0) AS BIGINT) AS sold,
       CAST(coalesce(sum(CASE WHEN side = 'buy' THEN quantity WHEN side = 'sell' THEN -quantity END), 0) AS BIGINT) AS net,
       CAST(count(*) FILTER (WHERE side IN ('buy', 'sell')) AS BIGINT) AS trades,
       CAST(count(*) FILTER (WHERE side IS NULL OR side NOT IN ('buy', 'sell')) AS BIGINT) AS other_rows
FROM t GROUP BY simbolo
