-- uses: checked_series, timed_rows, distinct_lead_times
SELECT table_name, year(valid_time)::INT AS valid_year, code, niva, side, valid_time, prog::INT AS prog, value
FROM (
    SELECT s.table_name, code, s.niva, 'source' AS side, reference_time, valid_time, prog, value
    FROM timed_rows UNPIVOT INCLUDE NULLS (value FOR name IN (dd, ff, tt, tt_k, td, rr, p, n, ch, fg, cl, cm, uu, z,
        xx)) r
    JOIN checked_series s ON s.table_name = r.table_name AND code = upper(name)
    WHERE NOT upper_air OR s.niva = r.niva
    UNION ALL
    SELECT table_name, code, niva, 'store', reference_time, valid_from, date_sub('hour', reference_time, valid_from),
           (value - addend) / factor
    FROM stored_facts
    JOIN checked_series ON series = struct_pack(dataprovider, placename, value_parameter, level_parameter, level_from,
        level_to)
    WHERE namespace = '1,2,3'
)
SEMI JOIN distinct_lead_times USING (table_name, prog)
WHERE year(valid_time) BETWEEN 1995 AND 2012 AND dayofyear(valid_time) <= 7 AND hour(reference_time) = 0
