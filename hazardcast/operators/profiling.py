"""Table profiling statistics, computed exactly or from fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardcast.functions.names import sql_text
from hazardcast.operators.encoding import unpivot_columns
from hazardcast.operators.ordering import with_row_number, with_running_total

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _rename_by_position(df: DataFrame) -> DataFrame:
    """Rename the columns by position to ``c0``, ``c1`` and so on."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, non-null count and null count in a single scan."""
    counts_df = _rename_by_position(df).selectExpr(
        "count(*) AS total", *(f"count(c{i}) AS c{i}" for i in range(len(df.columns)))
    )
    stack_args = ", ".join(
        f"{sql_text(name)}, {i + 1}, {sql_text(dtype)}, c{i}, total - c{i}"
        for i, (name, dtype) in enumerate(df.dtypes)
    )
    output_cols = "column_name, column_no, data_type, non_null_rows, null_rows"
    return counts_df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS ({output_cols})"
    )


def estimate_cardinality(df: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Return each string column's non-null count and HyperLogLog distinct count estimate.

    The default precision has a standard error of about 0.6%. Values are hashed first because the
    sketch would skip empty strings.
    """
    string_cols = {
        f"c{i}": name for i, (name, dtype) in enumerate(df.dtypes) if dtype == "string"
    }
    sketches_df = _rename_by_position(df).selectExpr(
        *(f"count({c}) AS {c}_rows" for c in string_cols),
        *(
            f"hll_sketch_agg(nvl2({c}, xxhash64({c}), NULL), {precision_bits}) AS {c}_sketch"
            for c in string_cols
        ),
    )
    stack_args = ", ".join(
        f"{sql_text(name)}, {c}_rows, hll_sketch_estimate({c}_sketch)"
        for c, name in string_cols.items()
    )
    output_cols = "column_name, non_null_rows, distinct_estimate"
    return sketches_df.selectExpr(
        f"stack({len(string_cols)}, {stack_args}) AS ({output_cols})"
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find the values that make up at least a ``support`` fraction of each column's non-null rows.

    A frequent-items sketch keeps the state size fixed regardless of the number of rare values. Its
    error is far below ``support / 4``, so no value with a frequency under ``support / 2`` is
    reported.
    """
    top_k = math.ceil(2 / support)
    top_values_df = (
        unpivot_columns(df, columns, "category_column", "category_value")
        .groupBy("category_column")
        .agg(
            F.expr("count(*) AS non_null_rows"),
            F.expr(f"approx_top_k(category_value, {top_k}, {20 * top_k}) AS top"),
        )
    )
    return (
        top_values_df.selectExpr(
            "*", "inline(top) AS (category_value, events_estimate)"
        )
        .filter(f"events_estimate >= {0.75 * support} * non_null_rows")
        .selectExpr(
            "category_column", "category_value", "non_null_rows", "events_estimate"
        )
    )


def levels_by_appearance(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each column's distinct values and their counts, numbered by first occurrence.

    Finding the first occurrence requires a sort, so rows are pre-aggregated by value combination
    before they are unpivoted.
    """
    combinations_df = df.groupBy(*columns).agg(
        F.expr("count(*) AS n"), F.expr(f"min(struct({', '.join(order_by)})) AS first")
    )
    levels_df = (
        unpivot_columns(
            combinations_df,
            columns,
            "category_column",
            "category_value",
            ["n", "first"],
        )
        .groupBy("category_column", "category_value")
        .agg(F.expr("sum(n) AS events"), F.expr("min(first) AS first_row"))
    )
    ranked_df = with_row_number(
        levels_df, "category_column", ["first_row", "category_value"], "place"
    )
    return ranked_df.selectExpr(
        "category_column", "category_value", "events", "int(place) AS appearance"
    )


def describe_by_group(
    df: DataFrame,
    group_col: str,
    value_col: str,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return per-group ``count``, ``mean``, sample ``stddev``, ``min``, exact quantiles and ``max``.

    Spark's ``percentile`` holds a group's distinct values in one task. Here they are counted and
    ranked across the cluster, and each quantile is interpolated between the two nearest ranks.
    """
    value_counts_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(group_col, F.expr(f"double({value_col}) AS x"))
        .agg(F.expr("count(*) AS n"))
    )
    cumulative_df = with_running_total(
        value_counts_df, group_col, ["x"], "n", "through"
    )
    totals_df = cumulative_df.groupBy(F.expr(f"{group_col} AS _group")).agg(
        F.expr("sum(n) AS total"), F.expr("sum(n * x) / sum(n) AS centre")
    )

    def value_at_sql(position: str) -> str:
        return f"min(x) FILTER (WHERE through > {position})"

    def quantile_sql(q: float) -> str:
        position = f"{q}D * (total - 1)"
        lower = value_at_sql(f"floor({position})")
        upper = value_at_sql(f"ceil({position})")
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    return (
        cumulative_df.join(totals_df, F.expr(f"{group_col} <=> _group"))
        .groupBy(group_col)
        .agg(
            F.expr("sum(n) AS count"),
            F.expr("max(centre) AS mean"),
            F.expr(
                "sqrt(try_divide(sum(n * pow(x - centre, 2)), sum(n) - 1)) AS stddev"
            ),
            F.expr("min(x) AS min"),
            *(F.expr(f"{quantile_sql(q)} AS {name}") for name, q in quantiles.items()),
            F.expr("max(x) AS max"),
        )
    )


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Return each column's exact count, min, max and mean, and its approximate quartiles.

    The quartiles have a relative rank error of ``1 / accuracy``.
    """
    probabilities = ", ".join(map(str, QUARTILES.values()))
    stats_df = (
        unpivot_columns(df, columns, "feature", "value")
        .groupBy("feature")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr("min(value) AS lowest"),
            F.expr("max(value) AS highest"),
            F.expr("avg(value) AS mean"),
            F.expr(
                f"percentile_approx(value, array({probabilities}), {accuracy}) AS quartiles"
            ),
        )
    )
    return stats_df.selectExpr(
        "* EXCEPT (quartiles)",
        *(f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
    )


def compute_correlations(panel_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations per unit, using rows where both columns are non-null.

    The result is null if either column is constant, whereas Spark's ``corr`` would raise an error.
    """
    sorted_cols = sorted(columns)
    index_pairs = ", ".join(
        f"({a}, {b})" for a, b in combinations(range(len(sorted_cols)), 2)
    )
    names_sql = f"array({', '.join(map(sql_text, sorted_cols))})"
    correlations_df = (
        panel_df.selectExpr(
            "unit", f"CAST(array({', '.join(sorted_cols)}) AS array<double>) AS cells"
        )
        .selectExpr("*", f"inline(array({index_pairs})) AS (a, b)")
        .selectExpr("unit", "a", "b", "cells[a] AS x", "cells[b] AS y")
        .groupBy("unit", "a", "b")
        .agg(
            F.expr("count(x, y) AS pairs"),
            F.expr(
                "try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x))) AS r"
            ),
        )
    )
    return correlations_df.selectExpr(
        "unit",
        f"{names_sql}[a] AS feature_a",
        f"{names_sql}[b] AS feature_b",
        "pairs",
        "if(abs(r) > 1, sign(r), r) AS correlation",
    )


def compute_histograms(
    panel_df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute a histogram per unit and integer column, with equal-width bins from min to max."""
    with_bounds_df = unpivot_columns(
        panel_df, columns, "feature", "value", keep=["unit"]
    ).selectExpr(
        "*",
        "min(value) OVER (PARTITION BY unit, feature) AS lowest",
        "max(value) OVER (PARTITION BY unit, feature) AS highest",
    )
    bin_index = f"least({bins} * (value - lowest) div greatest(highest - lowest, 1), {bins - 1})"
    return with_bounds_df.groupBy(
        "unit", "feature", F.expr(f"int({bin_index}) AS bin_no"), "lowest", "highest"
    ).agg(F.expr("count(*) AS frequency"))
