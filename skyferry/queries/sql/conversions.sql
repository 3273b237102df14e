-- The unit pairs that can be converted, as value * factor + addend.
SELECT source_unit, unit, factor::DOUBLE AS factor, addend::DOUBLE AS addend
FROM (VALUES
    ('celsius', 'kelvin', 1, 273.15),
    ('degrees', 'radians', pi() / 180, 0),
    ('mm', 'm', 0.001, 0),
    ('hPa', 'Pa', 100, 0)
) AS pairs(source_unit, unit, factor, addend)
