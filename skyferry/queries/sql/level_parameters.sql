-- The level catalog with each code's conversion.
-- uses: conversions
SELECT code AS level_code, levelparametername AS level_name,
       coalesce(factor, 1) AS level_factor, coalesce(addend, 0) AS level_addend
FROM level_catalog LEFT JOIN conversions USING (source_unit, unit)
