-- uses: accepted_spool_lines
SELECT file_path, line_no, table_name, level_code IS NOT NULL AS upper_air,
       wholes[1] AS aar, wholes[2] AS mnd, wholes[3] AS dag, wholes[4] AS tim, wholes[5] AS prog,
       if(upper_air, wholes[6], NULL) AS niva,
       cell['DD'] AS dd, cell['FF'] AS ff, cell['TT'] AS tt,
       if(list_contains(names, 'TT.K'), cell['TT.K'], cell['TT_K']) AS tt_k,
       cell['TD'] AS td, cell['RR'] AS rr, cell['P'] AS p, cell['N'] AS n,
       cell['CH'] AS ch, cell['FG'] AS fg, cell['CL'] AS cl, cell['CM'] AS cm,
       cell['UU'] AS uu, cell['Z'] AS z, cell['XX'] AS xx
FROM (SELECT *, try(map(names, numbers)) AS cell FROM accepted_spool_lines)
