-- One row per calendar day between the least and greatest valid day of the feed.
WITH days AS (
    SELECT CASE WHEN regexp_matches(substr("Date", 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS d
    FROM price_feed
), bounds AS (
    SELECT min(d) AS start_date, max(d) AS end_date FROM days
), cal AS (
    SELECT CAST(g AS DATE) AS "date"
    FROM bounds, generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP),
                                 INTERVAL 1 DAY) AS t(g)
)
SELECT "date", CAST(year("date") AS INTEGER) AS year, CAST(month("date") AS INTEGER) AS month,
       CAST(day("date") AS INTEGER) AS day, rpad(dayname("date"), 9, ' ') AS day_name,
       CAST(isodow("date") AS INTEGER) AS iso_weekday, isodow("date") IN (6, 7) AS is_weekend,
       CAST(weekofyear("date") AS INTEGER) AS week, CAST(quarter("date") AS INTEGER) AS quarter
FROM cal
