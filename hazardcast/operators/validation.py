"""Cross-validation and scorecards for any per-group model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardcast.functions.metrics import mae, r2, rmse
from hazardcast.models import Model
from hazardcast.operators.fitting import (
    Design,
    predictor_map_sql,
    fit_models,
    fit_predict,
)
from hazardcast.operators.splits import explode_folds

_CANDIDATE_TYPE = "struct<place: int, model_type: string, prediction: double>"


def holdout_forecast(
    split_df: DataFrame,
    design: Design,
    model: Model,
    keep: Sequence[str] = (),
    summarise: bool = False,
) -> DataFrame:
    """Fit a model on each group's training set and predict all rows, including unlabelled ones."""
    keep = ["side", *keep]
    return fit_predict(
        split_df, design, model, "side = 'train'", keep=keep, summarise=summarise
    )


def predict_out_of_fold(
    folds_df: DataFrame,
    design: Design,
    model: Model,
    num_folds: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Predict each row with the model fitted to its group's other folds.

    ``cv_r2``, repeated on every row of a group, is the unweighted mean R-squared of the folds with
    non-zero label variance.
    """
    predictions_df = fit_predict(
        explode_folds(folds_df, num_folds),
        design.per("held_out"),
        model,
        train="fold <> held_out",
        score="fold = held_out",
        keep=["fold", *keep],
    )
    partition_by = f"PARTITION BY {', '.join(design.keys)}"
    mse = f"avg(pow(prediction - {design.label}, 2)) OVER ({partition_by}, fold)"
    variance = f"var_pop({design.label}) OVER ({partition_by}, fold)"
    is_first_in_fold = f"day = min(day) OVER ({partition_by}, fold)"
    scored_df = predictions_df.selectExpr(
        "*",
        f"if({is_first_in_fold}, 1 - try_divide({mse}, {variance}), NULL) AS fold_r2",
    )
    output_cols = [*design.keys, "day", "fold", design.label, "prediction"]
    return scored_df.selectExpr(
        *output_cols, f"avg(fold_r2) OVER ({partition_by}) AS cv_r2", *keep
    )


def cross_validate(
    folds_df: DataFrame, design: Design, model: Model, num_folds: int
) -> DataFrame:
    """Return each group's train RMSE, test RMSE and held-out R-squared, averaged over folds."""
    fold_design = design.per("held_out")
    predictions_df = fit_predict(
        explode_folds(folds_df, num_folds),
        fold_design,
        model,
        train="fold <> held_out",
        keep=["fold"],
    ).selectExpr(
        "*",
        "if(fold <> held_out, prediction, NULL) AS fitted",
        "if(fold = held_out, prediction, NULL) AS unseen",
    )
    fold_metrics_df = predictions_df.groupBy(*fold_design.keys).agg(
        F.expr("count(fold) AS model_rows"),
        rmse("fitted", design.label).alias("train_rmse"),
        rmse("unseen", design.label).alias("test_rmse"),
        r2("unseen", design.label).alias("cv_r2"),
    )
    return fold_metrics_df.groupBy(*design.keys).agg(
        F.expr("max(model_rows) AS model_rows"),
        *(
            F.expr(f"avg({metric}) AS {metric}")
            for metric in ("train_rmse", "test_rmse", "cv_r2")
        ),
    )


def build_scorecard(
    split_df: DataFrame, design: Design, model: Model, num_folds: int, baseline_col: str
) -> DataFrame:
    """Return each group's model and baseline test MAE, and the model's cross-validated R-squared.

    The test set is treated as fold 0, which no model trains on, so the final fit and the fold
    fits run in one stage. If ``split_df`` is the output of :func:`holdout_forecast`, its
    ``prediction`` column is reused and only the folds are fitted.
    """
    fold_design = design.per("held_out")
    has_predictions = "prediction" in split_df.columns
    predictions_df = fit_predict(
        explode_folds(
            split_df.filter("side <> 'unused'"), num_folds, first=int(has_predictions)
        ),
        fold_design,
        model,
        train="fold <> held_out",
        score="coalesce(fold, 0) = held_out",
        keep=[baseline_col],
    )
    if has_predictions:
        test_df = split_df.filter("side = 'test'").withColumn("held_out", F.lit(0))
        predictions_df = predictions_df.union(test_df.select(predictions_df.columns))
    fold_metrics_df = predictions_df.groupBy(*fold_design.keys).agg(
        F.expr("count(*) AS scored"),
        mae(baseline_col, design.label).alias("baseline_mae"),
        mae("prediction", design.label).alias("model_mae"),
        r2("prediction", design.label).alias("r2"),
    )
    return fold_metrics_df.groupBy(*design.keys).agg(
        F.expr("sum(if(held_out > 0, scored, 0)) AS train_rows"),
        F.expr("sum(if(held_out = 0, scored, 0)) AS test_rows"),
        F.expr("max(baseline_mae) FILTER (WHERE held_out = 0) AS baseline_mae"),
        F.expr("max(model_mae) FILTER (WHERE held_out = 0) AS model_mae"),
        F.expr("avg(r2) FILTER (WHERE held_out > 0) AS cv_r2"),
    )


def get_test_predictions(
    forecast_df: DataFrame, design: Design, baseline_col: str
) -> DataFrame:
    """Return a holdout forecast's test rows, with each group's label range over train and test."""
    partition_by = f"PARTITION BY {', '.join(design.keys)}"
    with_bounds_df = forecast_df.filter("side <> 'unused'").selectExpr(
        *design.keys,
        "day",
        "side",
        f"{design.label} AS measured",
        f"{baseline_col} AS baseline",
        "prediction AS predicted",
        f"min({design.label}) OVER ({partition_by}) AS label_min",
        f"max({design.label}) OVER ({partition_by}) AS label_max",
    )
    return with_bounds_df.filter("side = 'test'").drop("side")


def compute_feature_importances(
    split_df: DataFrame, design: Design, forest: Model
) -> DataFrame:
    """Fit a forest per group and rank features by their share of the training error reduction."""
    return rank_importances(
        fit_models(split_df.filter("side = 'train'"), design, forest), design
    )


def rank_importances(summaries_df: DataFrame, design: Design) -> DataFrame:
    """Explode the ``importances`` of each group's forest into one ranked row per feature."""
    importances_df = summaries_df.selectExpr(
        *design.keys,
        f"explode({predictor_map_sql(design, 'importances')}) AS (feature, importance)",
    )
    window_spec = (
        f"PARTITION BY {', '.join(design.keys)} ORDER BY importance DESC, feature"
    )
    return importances_df.selectExpr(
        "*", f"row_number() OVER ({window_spec}) AS importance_rank"
    )


def compare_models(
    split_df: DataFrame, design: Design, candidates: Mapping[str, Model | str]
) -> DataFrame:
    """Compute the candidates' test errors on the same split and flag each group's ``best``.

    A candidate is either a model to fit or the name of a column of precomputed predictions.
    Candidates are ranked by MAE rounded to six decimals, with ties broken by input order.
    """
    models = {}
    precomputed_cols = []
    prediction_structs = []
    for i, (name, candidate) in enumerate(candidates.items()):
        prediction_col = f"prediction{i}"
        if isinstance(candidate, Model):
            models[prediction_col] = candidate
        else:
            split_df = split_df.selectExpr("*", f"{candidate} AS {prediction_col}")
            precomputed_cols.append(prediction_col)
        prediction_structs.append(
            F.struct(F.lit(i), F.lit(name), prediction_col).cast(_CANDIDATE_TYPE)
        )
    test_df = fit_predict(
        split_df,
        design,
        models,
        "side = 'train'",
        "side = 'test'",
        keep=precomputed_cols,
    )
    metrics_df = (
        test_df.filter("train_rows > 0")
        .select(*design.keys, design.label, F.inline(F.array(*prediction_structs)))
        .groupBy(*design.keys, "place", "model_type")
        .agg(
            F.expr("count(*) AS test_rows"),
            mae("prediction", design.label).alias("mae"),
            rmse("prediction", design.label).alias("rmse"),
        )
    )
    window_spec = f"PARTITION BY {', '.join(design.keys)} ORDER BY round(mae, 6), place"
    return metrics_df.selectExpr(
        "* EXCEPT (place)", f"row_number() OVER ({window_spec}) = 1 AS best"
    )
