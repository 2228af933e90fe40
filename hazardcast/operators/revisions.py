"""Deduplication of event logs that contain revisions and duplicate deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by the ``by`` columns.

    Uses an aggregation rather than a window, so rows are partially aggregated before the shuffle
    and skewed keys cost no more than any other. All columns are shuffled, so select only the
    required ones first.
    """
    value_cols = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    latest_record = F.expr(
        f"max_by(struct({value_cols}), struct({', '.join(by)})) AS winner"
    )
    output_cols = [
        f"`{name}`" if name in keys else f"winner.`{name}`" for name in df.columns
    ]
    return df.groupBy(*keys).agg(latest_record).selectExpr(*output_cols)


def get_current_events(events_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each event's latest revision, dropping the event if that revision is soft-deleted.

    The result contains ``event_id``, ``revision`` and the given columns.
    """
    revisions_df = events_df.selectExpr(
        "event_id", "revision", *columns, "deleted_date"
    )
    latest_df = get_latest_records(revisions_df, ["event_id"], by=["revision"])
    return latest_df.filter("deleted_date IS NULL").drop("deleted_date")
