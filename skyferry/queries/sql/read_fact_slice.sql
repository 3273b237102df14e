-- uses: sliced_facts
SELECT * EXCLUDE (stored_at, first_year, last_year, opens, closes) FROM sliced_facts
WHERE dataprovider = 'velda40' AND placename = '700100' AND first_year < last_year
