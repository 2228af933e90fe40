"""Streaming aggregation of the trial log from a running predictor search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardcast.sources.stored import KeyedTable, hash_partition_expr
from hazardcast.sources.trial_log import parse_trials
from hazardcast.streaming.job import StreamJob

_KEYS = ("unit", "model_type", "horizon")


class TrialLeaderboard(StreamJob):
    """Maintain the best predictor subset per unit, model and horizon in the ``leaders`` table.

    The input stream must have a ``line_text`` column. Ties are broken by fewest predictors, then
    by the sort order of the subsets.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = """
            unit string, model_type string, horizon int,
            trials bigint, best_r2 double, best_predictors string
        """
        table = KeyedTable(
            spark, f"{folder}/leaders", schema, _KEYS, hash_partition_expr("unit")
        )
        super().__init__(folder, table)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            parse_trials(stream)
            .filter("r2 IS NOT NULL")
            .groupBy(*_KEYS)
            .agg(
                F.expr("count(*) AS trials"),
                F.expr("max(r2) AS best_r2"),
                F.expr(
                    "min((-r2, predictor_count, predictors)).predictors AS best_predictors"
                ),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)
