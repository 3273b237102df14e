SELECT *, count(*) AS copies FROM forecast_rows GROUP BY ALL
