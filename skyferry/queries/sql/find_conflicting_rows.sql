-- uses: timed_rows
SELECT table_name, valid_time, prog, niva, code,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM timed_rows UNPIVOT (value FOR name IN (dd, ff, tt, tt_k, td, rr, p, n, ch, fg, cl, cm, uu, z, xx))
JOIN parameter_catalog ON code = upper(name)
WHERE valid_time IS NOT NULL
GROUP BY ALL
HAVING distinct_values > 1
