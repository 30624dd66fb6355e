"""Row-level transformations applied to a feed before it is staged."""

import functools
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

LOAD_DATE_COLUMN = "ins_dt"


def get_session_date(spark: SparkSession) -> date:
    """Return the current date in the session time zone, as a value that stays fixed if the run crosses midnight."""
    return spark.sql("SELECT current_date()").first()[0]


def with_load_date(df: DataFrame, load_date: date) -> DataFrame:
    """Add the load date as the last column, replacing any existing column of that name."""
    return df.drop(LOAD_DATE_COLUMN).selectExpr(
        "*", f"DATE '{load_date.isoformat()}' AS {LOAD_DATE_COLUMN}"
    )


def promote(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Copy nested fields, given as ``{column: dotted path}``, to top-level columns. A null parent yields nulls."""
    return (
        df.withColumns({name: expr(path) for name, path in fields.items()})
        if fields
        else df
    )


def first_rows(df: DataFrame, num_rows: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Return a preview. With ``order_by`` it is deterministic, and each task still emits at most ``num_rows`` rows."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def union_with_source_name(
    dfs_by_name: Mapping[str, DataFrame], source_column: str
) -> DataFrame:
    """Union named DataFrames, recording each row's source name in ``source_column``."""
    return union_all(
        df.select(lit(name).alias(source_column), "*")
        for name, df in dfs_by_name.items()
    )
