"""User-configurable migration settings."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Settings:
    """Settings that affect migration and verification results.

    namespace: store namespace in which facts are written and verified.
    place_by_geometry: name places by their lower-case geometry instead of their station id.
    row_filter: SQL predicate selecting the source rows to extract; ``None`` extracts all rows.
    first_year, last_year: inclusive range of years to verify.
    check_counts, check_values: enable the count checks and the value checks, respectively.
    sample_start, sample_end: inclusive (month, day) range in which values are compared each year.
    issue_hour: issue hour of the forecast runs whose values are compared.
    tolerance: two values match if their absolute difference, in source units, is less than this.
    """

    namespace: str = "1,2,3"
    place_by_geometry: bool = False
    row_filter: str | None = "aar = 2001"
    first_year: int = 1995
    last_year: int = 2012
    check_counts: bool = True
    check_values: bool = True
    sample_start: tuple[int, int] = (1, 1)
    sample_end: tuple[int, int] = (1, 7)
    issue_hour: int = 0
    tolerance: float = 0.01


DEFAULTS = Settings()

# Spark config key for the directory where built-in queries write their reports, files, models and store.
OUTPUT_DIR = "spark.skyferry.outputDir"

# Spark config keys that tune how work is distributed. They never affect results.
BROADCAST_BYTES = "spark.skyferry.broadcastBytes"
ROWS_PER_TASK = "spark.skyferry.rowsPerTask"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key, group or file is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, str(2_000_000)))
