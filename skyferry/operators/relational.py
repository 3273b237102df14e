"""Relational DataFrame helpers shared by all operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyferry.functions.sql import join_with_commas, quoted
from skyferry.schemas import Schema, to_ddl


def aggregate(df: DataFrame, keys: Iterable[str], *agg_exprs: str) -> DataFrame:
    """Group and aggregate using SQL expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(keys: Iterable[str], *dfs: DataFrame) -> DataFrame:
    """Sum every non-key column per key across the DataFrames, using 0 where a key is absent from an input.

    This aligns counts like a full outer join, but needs only one pre-aggregated shuffle.
    """
    keys = list(keys)
    combined_df = union_all(*dfs)
    sum_columns = [column for column in combined_df.columns if column not in keys]
    return aggregate(
        combined_df,
        keys,
        *(f"coalesce(sum({column}), 0) AS {column}" for column in sum_columns),
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Iterable[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Supports inner, left outer, semi and anti joins."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    renamed_df = right.selectExpr(
        *(
            f"{quoted(name)} AS {quoted(key_aliases.get(name, name))}"
            for name in right.columns
        )
    )
    return left.join(renamed_df, expr(condition), how).drop(*key_aliases.values())


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Iterable[str], how: str = "inner"
) -> DataFrame:
    """Run ``null_safe_join`` as a sort-merge join.

    Facts compress so well that Spark, estimating from file size, would otherwise broadcast millions of rows.
    """
    return null_safe_join(left, right.hint("merge"), keys, how)


def join_by_hash(
    left: DataFrame, right: DataFrame, keys: Iterable[str], how: str = "inner"
) -> DataFrame:
    """Join like ``shuffle_join`` on a wide key, sorting only by its hash and comparing full keys on hash matches."""
    key_columns = join_with_commas(keys)
    key_struct = f"struct({key_columns})"
    key_hash = f"xxhash64({key_columns})"
    hashed_df = right.selectExpr(
        f"* EXCEPT ({key_columns})",
        f"{key_hash} AS _right_hash",
        f"{key_struct} AS _right_key",
    )
    # Use >= and <= because Spark would make an equality predicate part of the join key.
    condition = expr(
        f"_hash = _right_hash AND {key_struct} >= _right_key AND {key_struct} <= _right_key"
    )
    joined_df = left.selectExpr("*", f"{key_hash} AS _hash").join(
        hashed_df.hint("merge"), condition, how
    )
    return joined_df.drop("_hash", "_right_hash", "_right_key")


def add_columns_without_inlining(df: DataFrame, *expressions: str) -> DataFrame:
    """Add expensive named expressions as columns, preventing later filters from re-evaluating them.

    Predicate pushdown inlines a projection's expressions into the filter, once per reference. Passing the new
    columns through a single-row generator keeps later filters above the projection.
    """
    extended_df = df.selectExpr("*", *expressions)
    new_columns = join_with_commas(
        map(quoted, extended_df.columns[-len(expressions) :])
    )
    return extended_df.selectExpr(
        f"* EXCEPT ({new_columns})", f"stack(1, {new_columns}) AS ({new_columns})"
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast exactly the schema's columns, filling missing ones with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({quoted(name) if name in existing_columns else 'NULL'} AS {data_type}) AS {quoted(name)}"
            for name, data_type in schema.items()
        )
    )


def empty(spark: SparkSession, schema: Schema) -> DataFrame:
    return conform_to_schema(spark.range(0).limit(0), schema)


def create_small_df(
    spark: SparkSession, schema: Schema, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame, such as names or settings, from local rows with values in schema order."""
    if not rows:
        return empty(spark, schema)
    spark_schema = StructType.fromDDL(to_ddl(schema))
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), schema=to_arrow_schema(spark_schema)),
        spark_schema,
    )
