"""Indexing and one-hot encoding of categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hazardcast.functions.names import column_names
from hazardcast.operators.joins import lookup_join


class CategoryLevel(NamedTuple):
    """A categorical value, with its index among all levels and the name of its indicator column."""

    column: str
    value: str
    place: int
    name: str


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    variable_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to long format, with one row per non-null value."""
    return df.unpivot(list(keep), list(columns), variable_col, value_col).filter(
        f"{value_col} IS NOT NULL"
    )


def find_levels(df: DataFrame, columns: Sequence[str]) -> list[CategoryLevel]:
    """Return each column's distinct non-null values in code point order, with unique names.

    They define a table's schema, so they are collected to the driver regardless of cardinality.
    """
    values = unpivot_columns(df, columns, "category", "level").distinct().collect()
    values.sort(key=lambda row: (columns.index(row.category), row.level))
    names = column_names(
        (f"{column}_{value}" for column, value in values), reserved=df.columns
    )
    return [CategoryLevel(*values[idx], idx, name) for idx, name in enumerate(names)]


def build_level_table(
    spark: SparkSession, levels: Sequence[CategoryLevel]
) -> DataFrame:
    """Build a lookup table of each level's ``category_column``, ``category_value`` and ``place``."""
    columns = {
        "category_column": pa.array([level.column for level in levels], pa.string()),
        "category_value": pa.array([level.value for level in levels], pa.string()),
        "place": pa.array([level.place for level in levels], pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def index_categories(
    df: DataFrame, columns: Sequence[str], levels: Sequence[CategoryLevel]
) -> DataFrame:
    """Replace categorical values with their level indices; unmatched values become null."""
    for column in columns:
        levels_df = build_level_table(
            df.sparkSession, [level for level in levels if level.column == column]
        )
        indexed_df = lookup_join(
            df, levels_df.selectExpr(f"category_value AS {column}", "place"), [column]
        )
        df = indexed_df.drop(column).withColumnRenamed("place", column)
    return df


def one_hot_encode(
    indexed_df: DataFrame, levels: Sequence[CategoryLevel], keep: Sequence[str]
) -> DataFrame:
    """Select ``keep`` and one 0/1 column per level from the output of :func:`index_categories`."""
    indicators = (
        f"int({level.column} <=> {level.place}) AS `{level.name}`" for level in levels
    )
    return indexed_df.selectExpr(*keep, *indicators)


def one_hot_string_sql(column: str, levels: Sequence[CategoryLevel]) -> str:
    """Build SQL that one-hot encodes a column from :func:`index_categories` as a 0/1 string."""
    indices = [level.place for level in levels if level.column == column]
    first = min(indices, default=0)
    last = max(indices, default=0)
    encoded_sql = (
        f"concat(repeat('0', {column} - {first}), '1', repeat('0', {last} - {column}))"
    )
    return f"coalesce({encoded_sql}, repeat('0', {len(indices)}))"
