"""Table schemas, defined as ordered mappings from column name to Spark SQL type.

A *source table* is named ``<model>_<station>`` and has one row per forecast time and level. A *fact* is
a single value together with its key columns. Timestamps are timezone-naive and interpreted as UTC.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Forecast valid time (year, month, day, hour) and lead time in hours.
TIME_COLUMNS = ("aar", "mnd", "dag", "tim", "prog")
KEY_HEADER = tuple(column.upper() for column in TIME_COLUMNS)

# Pressure level in hPa; present only in upper-air tables.
LEVEL_COLUMN = "niva"

# Wind direction and speed, raw and corrected temperature, dew point, precipitation, pressure, total cloud
# cover, four cloud layers, humidity, height and a quality flag. A source may have additional numeric columns.
VALUE_COLUMNS = (
    "dd",
    "ff",
    "tt",
    "tt_k",
    "td",
    "rr",
    "p",
    "n",
    "ch",
    "fg",
    "cl",
    "cm",
    "uu",
    "z",
    "xx",
)

SOURCE_ROW_SCHEMA = {
    "table_name": "string",
    **dict.fromkeys((*TIME_COLUMNS, LEVEL_COLUMN), "int"),
    **dict.fromkeys(VALUE_COLUMNS, "double"),
}
SOURCE_COLUMN_SCHEMA = {
    "table_name": "string",
    "column_no": "int",
    "column_name": "string",
}

# One row per text file line. A null line is a placeholder: an empty file is one such row with line_no 0.
LINE_SCHEMA = {
    "file_path": "string",
    "line_no": "bigint",
    "line": "string",
    "modified_at": "timestamp_ntz",
}
CATALOG_LINE_SCHEMA = {"file_name": "string", "line_no": "bigint", "line": "string"}

PLACE_KEY = {"dataprovider": "string", "namespace": "string", "placename": "string"}
RUN_KEY = {**PLACE_KEY, "reference_time": "timestamp_ntz"}
LEVEL_KEY = {"level_parameter": "string", "level_from": "double", "level_to": "double"}

# Only the level columns are nullable, and they use null-safe equality. Key uniqueness is not enforced.
FACT_KEY = {
    **RUN_KEY,
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "value_parameter": "string",
    **LEVEL_KEY,
}
FACT_SCHEMA = {**FACT_KEY, "value": "double"}
STORED_FACT_SCHEMA = {**FACT_SCHEMA, "stored_at": "timestamp_ntz"}

# Metadata shared by all facts with the same series and lead time.
GROUP_SCHEMA = {
    **PLACE_KEY,
    "lead_hours": "bigint",
    "value_parameter": "string",
    **LEVEL_KEY,
}

PLACE_SCHEMA = {"place_id": "bigint", "placename": "string", "namespace": "string"}
SLICE_REQUEST_SCHEMA = {
    "request_id": "bigint",
    "dataprovider": "string",
    "placename": "string",
    "first_year": "int",
    "last_year": "int",
    "value_parameter": "string",
    "level_parameter": "string",
    "level_value": "double",
}

# Catalog schemas. Column order matches the field order in the catalog text files.
STATION_SCHEMA = {
    "synop": "string",
    "fromtime": "date",
    "lat": "double",
    "lon": "double",
    "geom": "string",
}
PROVIDER_SCHEMA = {
    "dataprovider": "string",
    "tablemodelname": "string",
    "shortmodelname": "string",
}
PARAMETER_SCHEMA = {
    "code": "string",
    "source_unit": "string",
    "valueparametername": "string",
    "levelparametername": "string",
    "groundlevelparametername": "string",
    "groundlevel": "double",
    "unit": "string",
}
LEVEL_SCHEMA = {
    "code": "string",
    "source_unit": "string",
    "levelparametername": "string",
    "unit": "string",
}

# Linear conversion from ``source_unit`` to ``unit``: value * factor + addend.
UNIT_RULE_SCHEMA = {
    "source_unit": "string",
    "unit": "string",
    "factor": "double",
    "addend": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
