SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value
FROM (
    SELECT table_name, upper(name) AS column_name, value
    FROM forecast_rows UNPIVOT INCLUDE NULLS (value FOR name IN (dd, ff, tt, tt_k, td, rr, p, n, ch, fg, cl, cm, uu, z,
        xx))
)
JOIN source_columns USING (table_name, column_name)
GROUP BY ALL
