-- uses: value_parameters
SELECT * FROM (
    SELECT dataprovider, placename, reference_time, valid_from AS valid_time, lower(code) AS name,
           (value - addend) / factor AS number
    FROM stored_facts JOIN value_parameters
        ON value_parameter = valueparametername AND level_parameter IS NOT DISTINCT FROM groundlevelparametername
        AND level_from IS NOT DISTINCT FROM groundlevel AND level_to IS NOT DISTINCT FROM groundlevel
    WHERE namespace = '1,2,3' AND valid_from = valid_to
      AND code IN ('DD', 'FF', 'TT', 'TT_K', 'TD', 'RR', 'P', 'N', 'CH', 'FG', 'CL', 'CM', 'UU', 'Z')
    QUALIFY row_number() OVER (PARTITION BY dataprovider, placename, reference_time, valid_from, code
                               ORDER BY stored_at DESC, value DESC) = 1
)
PIVOT (max(number) FOR name IN ('dd', 'ff', 'tt', 'tt_k', 'td', 'rr', 'p', 'n', 'ch', 'fg', 'cl', 'cm', 'uu', 'z'))
