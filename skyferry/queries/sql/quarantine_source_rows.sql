-- uses: timed_rows
SELECT table_name, aar, mnd, dag, tim, prog,
       CASE WHEN list_count([aar, mnd, dag, tim, prog]) < 5 THEN 'missing_field'
            WHEN valid_date IS NULL THEN 'no_such_date'
            ELSE 'bad_hour' END AS reason,
       count(*) AS row_count
FROM timed_rows WHERE valid_time IS NULL GROUP BY ALL
