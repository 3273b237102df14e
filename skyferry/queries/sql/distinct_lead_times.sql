SELECT DISTINCT table_name, prog FROM forecast_rows WHERE prog != 0 AND prog % 3 = 0
