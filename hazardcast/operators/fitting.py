"""Per-group model fitting, with all groups fitted in a single Spark stage.

A group is all or part of one unit's panel rows, so its size is bounded by the number of days in
the history and not by the number of events. Training and scoring run on the executors; neither
rows nor models are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazardcast.models import Model
from hazardcast.session import get_task_count
from hazardcast.study import Study


@dataclass(frozen=True)
class Design:
    """The predictor columns, label column and grouping keys of a per-group model."""

    predictors: tuple[str, ...]
    label: str
    keys: tuple[str, ...] = ("unit",)

    @classmethod
    def of(cls, study: Study) -> Design:
        """Create a per-unit design from the study's label and all its predictors."""
        return cls(study.predictors, study.label)

    def per(self, *keys: str) -> Design:
        """Return a copy of this design with additional grouping keys."""
        return replace(self, keys=(*self.keys, *keys))

    @property
    def scorable(self) -> str:
        """SQL predicate for rows whose predictors are all non-null."""
        return " AND ".join(f"{name} IS NOT NULL" for name in self.predictors)

    @property
    def complete(self) -> str:
        """SQL predicate for rows whose predictors and label are all non-null."""
        return f"{self.scorable} AND {self.label} IS NOT NULL"

    def pack(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select the keys, ``day``, ``extra_exprs``, and one array of the predictors and label.

        Serializing a group to Python costs more per column than per value.
        """
        values_sql = (
            f"CAST(array({', '.join(self.predictors)}, {self.label}) AS array<double>)"
        )
        return df.selectExpr(
            *self.keys, "day", *extra_exprs, f"{values_sql} AS _values"
        )

    def unpack(self, group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a packed group's predictor matrix and labels, with nulls converted to NaN."""
        flat_values = (
            group["_values"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        values = flat_values.reshape(len(group), -1)
        return values[:, :-1], values[:, -1]


def repartition_for_compute(
    df: DataFrame, keys: Sequence[str] = ("unit",), waves: int = 1
) -> DataFrame:
    """Repartition by ``keys`` into at least ``waves`` tasks per core.

    Adaptive query execution sizes tasks by bytes, and would run small but compute-heavy data on
    only a few cores. Partitioning a panel by unit also lets downstream windows, splits and fits
    run without another shuffle.
    """
    return df.repartition(get_task_count(df.sparkSession, waves), *keys)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Mapping[str, Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group's rows in day order; it must return the columns of ``schema``.

    The keys are added to every output row, and NaN becomes null.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def apply(group):
        columns = func(group.sort_by("day"))
        arrays = [
            pa.array(columns[field.name], field.type, from_pandas=True)
            for field in arrow_schema
        ]
        key_arrays = [pa.repeat(group[key][0], len(arrays[0])) for key in keys]
        return pa.table([*key_arrays, *arrays], names=[*keys, *arrow_schema.names])

    output_schema = StructType([*(df.schema[key] for key in keys), *result_schema])
    return df.groupBy(*keys).applyInArrow(apply, output_schema)


def fit_predict(
    df: DataFrame,
    design: Design,
    models: Model | Mapping[str, Model],
    train: str,
    score: str = "true",
    keep: Sequence[str] = (),
    summarise: bool = False,
) -> DataFrame:
    """Fit each group's model to its ``train`` rows and return its ``score`` rows with predictions.

    Both are SQL predicates, and incomplete rows are never trained on. A single model produces the
    column ``prediction``; several produce a column each. A prediction is null if a predictor is
    null or the group has no training rows. ``train_rows`` is the group's training row count.
    The keys, ``day``, the label and the ``keep`` columns are passed through from the input. With
    ``summarise``, each group's first row also holds the summary of the ``prediction`` model.
    """
    models = {"prediction": models} if isinstance(models, Model) else dict(models)
    passthrough_cols = [*design.keys, "day", design.label, *keep]
    summary = models["prediction"].summary if summarise else {}
    added_schema = {
        **dict.fromkeys(models, "double"),
        "train_rows": "bigint",
        **summary,
    }
    added_schema = StructType.fromDDL(
        ", ".join(f"`{name}` {dtype}" for name, dtype in added_schema.items())
    )
    summary_fields = [
        field for field in to_arrow_schema(added_schema) if field.name in summary
    ]

    def predict(group):
        group = group.sort_by("day")
        x, y = design.unpack(group)
        train_mask = group["_train"].to_numpy()
        score_mask = group["_score"].to_numpy()
        x_score = x[score_mask]
        is_scorable = ~np.isnan(x_score).any(axis=1) & train_mask.any()
        result = group.select(passthrough_cols).filter(score_mask)
        fitted_models = {
            name: models[name].fit(x[train_mask], y[train_mask])
            for name in models
            if is_scorable.any()
        }
        for name in models:
            predictions = np.zeros(len(x_score))
            if fitted_models:
                predictions[is_scorable] = fitted_models[name].predict(
                    x_score[is_scorable]
                )
            result = result.append_column(
                name, pa.array(predictions, mask=~is_scorable)
            )
        result = result.append_column(
            "train_rows", pa.array(np.full(len(x_score), train_mask.sum()))
        )
        for field in summary_fields:
            summary_values = (
                [getattr(fitted_models["prediction"], field.name)]
                if fitted_models
                else []
            )
            summary_values += [None] * (len(x_score) - len(summary_values))
            result = result.append_column(field, pa.array(summary_values, field.type))
        return result

    packed_df = design.pack(
        df,
        design.label,
        *keep,
        f"(({train}) AND {design.complete}) IS TRUE AS _train",
        f"({score}) IS TRUE AS _score",
    )
    output_schema = StructType(
        [*packed_df.schema[: len(passthrough_cols)], *added_schema]
    )
    return packed_df.groupBy(*design.keys).applyInArrow(predict, output_schema)


def fit_models(df: DataFrame, design: Design, model: Model) -> DataFrame:
    """Fit each group's model to its complete rows and return one model summary row per group."""

    def fit_and_summarise(group):
        fitted_model = model.fit(*design.unpack(group))
        summary = {name: [getattr(fitted_model, name)] for name in model.summary}
        return {**summary, "train_rows": [len(group)]}

    train_df = design.pack(df.where(design.complete))
    schema = "".join(f"{name} {dtype}, " for name, dtype in model.summary.items())
    return map_groups(
        train_df, design.keys, fit_and_summarise, schema + "train_rows bigint"
    )


def apply_coefficients(
    df: DataFrame, coefficients: DataFrame, design: Design, log_link: bool = False
) -> DataFrame:
    """Join stored linear model coefficients to add ``prediction``; Poisson models use a log link."""
    terms = " + ".join(
        f"slopes[{idx}] * {name}" for idx, name in enumerate(design.predictors)
    )
    linear_predictor = f"intercept + ({terms})"
    prediction = f"exp({linear_predictor})" if log_link else linear_predictor
    joined_df = df.join(coefficients, list(design.keys), "left")
    return joined_df.selectExpr(*df.columns, f"{prediction} AS prediction")


def predictor_map_sql(design: Design, array_col: str) -> str:
    """Build SQL that maps each predictor name to its entry in an array column of a model summary."""
    names = ", ".join(f"'{name}'" for name in design.predictors)
    return f"map_from_arrays(array({names}), {array_col})"
