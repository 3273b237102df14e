-- Every line of a staged spool with its tokens, its file's first header, and what is wrong with it.
-- uses: staged_lines
WITH split AS (
    SELECT *, list_filter(string_split_regex(line, '[ \t]'), lambda token: token != '') AS tokens,
           coalesce(contains(line, 'AAR'), false) AS is_header,
           coalesce(NOT is_header AND len(tokens) > 0, false) AS is_data,
           list_transform(tokens, lambda token:
               if(regexp_full_match(token, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), try_cast(token AS DOUBLE), NULL))
                   AS numbers,
           list_transform(numbers, lambda number: if(number = floor(number), try_cast(number AS INT), NULL)) AS wholes
    FROM staged_lines WHERE kind = 'spool'
)
SELECT split.*, header_no, names,
       names[1:5] = ['AAR', 'MND', 'DAG', 'TIM', 'PROG'] AS starts_rightly,
       is_header AND if(line_no = header_no, NOT starts_rightly OR list_unique(names) < len(names), tokens != names)
           AS bad_header,
       is_data AND (len(tokens) != len(names)
                    OR list_count(numbers) != len(list_filter(tokens, lambda token: token != 'NA'))) AS malformed,
       CASE WHEN wholes[1] BETWEEN 1 AND 9999 AND wholes[4] BETWEEN 0 AND 24 AND wholes[5] IS NOT NULL
            THEN try(make_date(wholes[1], wholes[2], wholes[3])) + to_hours(wholes[4]) END AS valid_time
FROM split
LEFT JOIN (
    SELECT file_path, min(line_no) AS header_no, arg_min(tokens, line_no) AS names FROM split WHERE is_header
    GROUP BY ALL
) USING (file_path)
