-- uses: sound_parameter_entries, conversions
WITH known AS (
    SELECT 'parameters.txt' AS file_name, * FROM parameter_catalog
    UNION ALL BY NAME SELECT 'levels.txt' AS file_name, * FROM level_catalog
), editions AS (
    SELECT * REPLACE (coalesce(factor, 1) AS factor, coalesce(addend, 0) AS addend)
    FROM (SELECT 0 AS line_no, * FROM known UNION ALL BY NAME FROM sound_parameter_entries)
    LEFT JOIN conversions USING (source_unit, unit)
), pairs AS MATERIALIZED (
    SELECT file_name, code, arg_min(editions, line_no) AS was, arg_max(editions, line_no) AS now
    FROM editions GROUP BY ALL HAVING min(line_no) = 0
), fitted AS (
    SELECT f.*,
        (SELECT arg_min(p, p.code) FROM pairs p
         WHERE f.namespace = '1,2,3' AND was.valueparametername = f.value_parameter
           AND was.groundlevelparametername IS NOT DISTINCT FROM f.level_parameter
           AND was.groundlevel IS NOT DISTINCT FROM f.level_from AND was.groundlevel IS NOT DISTINCT FROM f.level_to
        ) AS ground,
        (SELECT arg_min(p, p.code) FROM pairs p WHERE was.valueparametername = f.value_parameter) AS by_name,
        (SELECT arg_min(p, p.code) FROM pairs p
         WHERE f.namespace = '1,2,3' AND p.file_name = 'levels.txt' AND was.levelparametername = f.level_parameter
        ) AS by_level
    FROM stored_facts f
)
SELECT dataprovider, namespace, placename, reference_time, valid_from, valid_to,
       coalesce(fit.now.valueparametername, value_parameter) AS value_parameter,
       if(ground IS NULL, coalesce(up.now.levelparametername, level_parameter), ground.now.groundlevelparametername)
           AS level_parameter,
       if(ground IS NULL,
          coalesce((level_from - up.was.addend) / up.was.factor * up.now.factor + up.now.addend, level_from),
          ground.now.groundlevel) AS level_from,
       if(ground IS NULL,
          coalesce((level_to - up.was.addend) / up.was.factor * up.now.factor + up.now.addend, level_to),
          ground.now.groundlevel) AS level_to,
       coalesce((value - fit.was.addend) / fit.was.factor * fit.now.factor + fit.now.addend, value) AS value,
       stored_at, fit.code AS code
FROM (
    SELECT *, if(ground IS NULL AND by_level IS NOT NULL, by_name, ground) AS fit,
           if(ground IS NULL AND by_name IS NOT NULL, by_level, NULL) AS up
    FROM fitted
)
