-- The verified years: all of them together, and each by itself.
SELECT 1995 AS first_year, 2012 AS last_year
UNION ALL
SELECT range::INT, range::INT FROM range(1995, 2013)
