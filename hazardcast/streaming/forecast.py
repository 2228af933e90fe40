"""Live forecasts from the event stream using pretrained models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardcast.models import Ridge
from hazardcast.operators.fitting import Design, apply_coefficients, fit_models
from hazardcast.operators.panel import build_daily_panel
from hazardcast.operators.windows import build_latest_features, with_label_end
from hazardcast.plans.features import load_model_features
from hazardcast.sources.results import save_table
from hazardcast.sources.stored import KeyedTable, hash_partition_expr
from hazardcast.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob
from hazardcast.study import FORECAST_STUDY, MEASURES, Study
from hazardcast.workspace import reused


def save_ridge_models(
    spark: SparkSession,
    data_dir: str,
    models_path: str,
    cutoff: date,
    study: Study = FORECAST_STUDY,
) -> DataFrame:
    """Fit a ridge model per unit on the labels known at the cutoff, and save the coefficients."""
    features = with_label_end(
        load_model_features(spark, data_dir, study), study.horizon
    )
    train_df = features.filter(f"label_end <= DATE '{cutoff.isoformat()}'")
    return save_table(fit_models(train_df, Design.of(study), Ridge()), models_path)


class LiveForecast(StreamJob):
    """Maintain each unit's latest features and forecast in the ``forecasts`` table.

    A late report can insert a day anywhere in a unit's history, but days are never removed, so a
    day outside the widest window cannot re-enter it. Each unit therefore stores only its ``recent``
    days, making batch cost independent of history length. Changing widths requires a new folder.

    The models at ``models_path`` are read-only; a unit without a model gets no prediction. Units
    are hashed into ``partitions`` partitions, and a batch reads only those containing its units.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        models_path: str,
        study: Study = FORECAST_STUDY,
        partitions: int = 16,
    ):
        sum_fields = "".join(f"{name} bigint, " for name in study.predictors[1:])
        recent_field = (
            "recent array<struct<day: date, incidents: bigint, observations: bigint>>"
        )
        schema = f"unit string, day date, weekday int, {sum_fields} {recent_field}, prediction double"
        partition_expr = hash_partition_expr("unit", partitions)
        table = KeyedTable(
            spark, f"{folder}/forecasts", schema, ["unit"], partition_expr
        )
        super().__init__(folder, table)
        self.models = spark.read.parquet(models_path)
        self.study = study

    def transform(self, stream: DataFrame) -> DataFrame:
        return build_daily_panel(stream, self.study)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with reused(batch):
            existing_df = self.table.read(matching=batch.select("unit"))
            daily_counts = existing_df.selectExpr("unit", "inline(recent)").unionByName(
                batch.drop("weekday")
            )
            # The batch holds updated daily totals. Totals never decrease, so the max is the latest.
            max_aggs = (F.max(name).alias(name) for name in MEASURES)
            panel = (
                daily_counts.repartition("unit").groupBy("unit", "day").agg(*max_aggs)
            )
            features = build_latest_features(panel, self.study)
            forecasts = apply_coefficients(features, self.models, Design.of(self.study))
            self.table.upsert(forecasts, batch_id)

    def result(self) -> DataFrame:
        feature_columns = [self.study.baseline, self.study.activity]
        return self.table.read().selectExpr(
            "unit", "day", *feature_columns, "prediction"
        )
