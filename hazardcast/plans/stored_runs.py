"""Jobs that write the library's forecasts to a results store and evaluate them.

A results store is a data directory with a ``forecast_log`` table, so every job in
:mod:`hazardcast.plans.forecast_log` can read it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazardcast.models import model_named
from hazardcast.operators.fitting import Design
from hazardcast.operators.validation import holdout_forecast
from hazardcast.plans.backtests import CUTOFFS, cutoff_refit
from hazardcast.plans.features import load_split_features
from hazardcast.plans.forecast_log import compute_backtest_errors, review_runs
from hazardcast.session import get_task_count
from hazardcast.sources.files import exists
from hazardcast.sources.results import save_table
from hazardcast.sources.tables import SCHEMAS, read_table, get_table_path
from hazardcast.study import FORECAST_STUDY, Study
from hazardcast.workspace import get_job_dir


def append_forecast(
    forecast: DataFrame,
    store: str,
    run_id: int,
    model_type: str,
    cutoff: date | None = None,
    label: str = FORECAST_STUDY.label,
) -> None:
    """Append one run's ``unit``, ``day``, label and ``prediction`` to a results store.

    Existing rows are preserved, including those of the same run, and new rows get higher entry ids.
    Concurrent writers are not supported.
    """
    spark = forecast.sparkSession
    path = get_table_path(store, "forecast_log")
    max_entry_id = None
    if exists(spark, path):
        (max_entry_id,) = (
            read_table(spark, store, "forecast_log").agg(F.max("entry_id")).first()
        )
    num_partitions = get_task_count(spark)
    id_offset = (
        F.monotonically_increasing_id() % 2**33 * num_partitions
        + F.spark_partition_id()
    )
    columns = {
        "entry_id": id_offset + (max_entry_id or 0) + 1,
        "run_id": F.lit(run_id),
        "run_at": F.localtimestamp(),
        "model_type": F.lit(model_type),
        "max_date": F.date_format(F.lit(cutoff), "M/d/yyyy"),
        "business_unit": F.col("unit"),
        "date_key": F.col("day"),
        "rolling14_forward": F.col(label),
        "noted_error": F.lit(None),
    }
    entries_df = forecast.repartition(num_partitions, "unit").withColumns(columns)
    entries_df.to(StructType.fromDDL(SCHEMAS["forecast_log"])).write.parquet(
        path, mode="append"
    )


def store_forecast(
    spark: SparkSession,
    data_dir: str,
    store: str,
    run_id: int,
    model: str = "forest",
    study: Study = FORECAST_STUDY,
) -> DataFrame:
    """Forecast per unit and day with the named model, and append the run to a results store."""
    estimator = model_named(model, study.trees, study.seed)
    forecast = holdout_forecast(
        load_split_features(spark, data_dir, study), Design.of(study), estimator
    )
    append_forecast(forecast, store, run_id, model, label=study.label)
    return read_table(spark, store, "forecast_log").filter(F.col("run_id") == run_id)


def review_stored_runs(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = ("forest", "ridge"),
    cutoffs: Sequence[date] = (*CUTOFFS, CUTOFFS[-1]),
    study: Study = FORECAST_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Store a forecast per model and a refit per cutoff as runs numbered from 1, and evaluate them.

    A duplicate cutoff is appended again under the same run id, like a rerun; its rows are stored
    twice but scored once. The refits' daily errors are also written to ``backtest_report``.
    """
    store = get_job_dir(spark, "review_stored_runs", output_dir)
    for run_id, model in enumerate(models, start=1):
        store_forecast(spark, data_dir, store, run_id, model, study)
    run_ids = {
        cutoff: run_id
        for run_id, cutoff in enumerate(dict.fromkeys(cutoffs), len(models) + 1)
    }
    refits = cutoff_refit(spark, data_dir, list(run_ids), study, store)
    for cutoff in cutoffs:
        refit = refits.filter(F.col("cutoff") == cutoff)
        append_forecast(refit, store, run_ids[cutoff], "forest", cutoff, study.label)
    forecast_log = read_table(spark, store, "forecast_log")
    save_table(compute_backtest_errors(forecast_log), f"{store}/backtest_report")
    return review_runs(spark, store)
