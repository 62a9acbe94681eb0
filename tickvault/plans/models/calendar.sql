SELECT day AS date,
       year(day) AS year,
       month(day) AS month,
       dayofmonth(day) AS day,
       rpad(date_format(day, 'EEEE'), 9, ' ') AS day_name,
       weekday(day) + 1 AS iso_weekday,
       weekday(day) >= 5 AS is_weekend,
       weekofyear(day) AS week,
       quarter(day) AS quarter
FROM (SELECT explode(CASE WHEN date'{end_date}' >= date'{start_date}'
                          THEN sequence(date'{start_date}', date'{end_date}', INTERVAL 1 DAY) END) AS day)
