"""Convert documents between the caller's schema and the operators' internal schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardcast.operators.joins import broadcast_if_small
from hazardcast.session import temporary_settings
from hazardcast.workspace import materialize_as_parquet

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage, and let Spark clean up the upstream shuffle files."""
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_as_parquet(rows)


def wrap_documents(docs: DataFrame, **aliases: str) -> DataFrame:
    """Return ``doc_id``, a non-null ``text``, and the original ``row`` as a struct.

    The struct's fields are named by position, so input columns cannot collide with an operator's.
    ``aliases`` selects additional columns: ``path="source"`` exposes ``source`` as ``path``.
    """
    names = docs.columns
    if missing := {"doc_id", "text", *aliases.values()} - set(names):
        raise ValueError(
            f"The documents lack the columns: {', '.join(sorted(missing))}"
        )

    def get_column(name: str) -> Column:
        return F.col(f"_{names.index(name)}")

    return docs.toDF(*(f"_{index}" for index in range(len(names)))).select(
        get_column("doc_id").cast("long").alias("doc_id"),
        F.coalesce(
            F.make_valid_utf8(get_column("text").cast("string")), F.lit("")
        ).alias("text"),
        *(get_column(name).alias(alias) for alias, name in aliases.items()),
        F.struct("*").alias("row"),
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Apply :func:`wrap_documents` and add a unique ``key`` that preserves ``doc_id`` order.

    If all ids are non-null and unique, they are used as keys. Otherwise ordered surrogate keys are
    generated and materialized so that they stay stable across task retries.
    """
    rows = wrap_documents(docs)
    row_count, distinct_id_count = rows.select(
        F.count("*"), F.count_distinct("doc_id")
    ).first()
    if row_count == distinct_id_count:
        return rows.withColumn("key", F.col("doc_id"))
    # A temporary key breaks ties between equal rows, so the sort can spread them across partitions.
    numbered = materialize_and_release_shuffles(
        rows.withColumn("key", F.monotonically_increasing_id())
    )
    ordered = numbered.orderBy(F.asc_nulls_last("doc_id"), F.crc32("text"), "key")
    return materialize_and_release_shuffles(
        ordered.withColumn("key", F.monotonically_increasing_id())
    )


def exclude_keys(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join rows from :func:`with_document_key` against ``excluded`` on ``key``."""
    return rows.join(
        broadcast_if_small(materialize_and_release_shuffles(excluded.select("key"))),
        "key",
        "left_anti",
    )


def unwrap_documents(
    rows: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore :func:`wrap_documents` rows to the schema of ``docs``, applying ``overrides``."""
    columns = [
        (
            overrides[field.name].cast(field.dataType)
            if field.name in overrides
            else f"row._{index}"
        )
        for index, field in enumerate(docs.schema)
    ]
    return rows.select(columns).toDF(*docs.columns)
