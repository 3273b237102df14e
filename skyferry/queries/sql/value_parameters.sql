-- The parameter catalog with each code's conversion.
-- uses: conversions
SELECT p.*, coalesce(factor, 1) AS factor, coalesce(addend, 0) AS addend
FROM parameter_catalog p LEFT JOIN conversions USING (source_unit, unit)
