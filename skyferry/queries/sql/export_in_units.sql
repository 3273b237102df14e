-- Every unit that reaches a wanted one is worked out by hand, as (number + shift) * scale + addend.
WITH targets(stored_unit, wanted, shift, scale, addend) AS (
    VALUES
        ('kelvin', 'fahrenheit', -273.15e0, 1.8e0, 32e0),
        ('celsius', 'fahrenheit', 0, 1.8e0, 32),
        ('m', 'inches', 0, 100 / 2.54e0, 0),
        ('cm', 'inches', 0, 1 / 2.54e0, 0),
        ('mm', 'inches', 0, 1 / 25.4e0, 0),
        ('m/s', 'knots', 0, 3.6e0 / 1.852e0, 0),
        ('km/h', 'knots', 0, 1 / 1.852e0, 0),
        ('Pa', 'hPa', 0, 0.01e0, 0),
        ('radians', 'degrees', 0, 180 / pi(), 0)
), value_units AS (
    SELECT valueparametername AS value_parameter, first(coalesce(unit, source_unit) ORDER BY code) AS stored_value_unit
    FROM parameter_catalog GROUP BY ALL
), level_units AS (
    SELECT levelparametername AS level_parameter, first(coalesce(unit, source_unit) ORDER BY code) AS stored_level_unit
    FROM level_catalog GROUP BY ALL
)
SELECT dataprovider, namespace, placename, reference_time, valid_from, valid_to, value_parameter, level_parameter,
       coalesce((level_from + l.shift) * l.scale + l.addend, level_from) AS level_from,
       coalesce((level_to + l.shift) * l.scale + l.addend, level_to) AS level_to,
       coalesce((value + v.shift) * v.scale + v.addend, value) AS value,
       coalesce(v.wanted, stored_value_unit) AS value_unit, coalesce(l.wanted, stored_level_unit) AS level_unit
FROM stored_facts
LEFT JOIN value_units USING (value_parameter)
LEFT JOIN level_units USING (level_parameter)
LEFT JOIN targets v ON v.stored_unit = stored_value_unit
LEFT JOIN targets l ON l.stored_unit = stored_level_unit
WHERE namespace = '1,2,3'
