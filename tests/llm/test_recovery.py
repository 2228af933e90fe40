"""Test that task failures and lost shuffle files do not change results."""

import pytest
from pyspark import TaskContext

from hazardcast.llm import substring_dedup
from hazardcast.llm.jaccard import drop_near_duplicates
from hazardcast.llm.packing import pack_pieces
from hazardcast.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import make_documents_df, generate_overlapping_texts
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "operator", [drop_near_duplicates, pack_pieces, remove_repeated_bytes]
)
def test_result_is_recomputed_after_shuffle_file_loss(spark, operator):
    result = operator(make_documents_df(spark, generate_overlapping_texts()))
    expected = collect_sorted_rows(result.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(result.collect()) == expected


def test_retried_bucket_tasks_return_same_result(spark, monkeypatch):
    def fail_first_attempt(bucket, window, original_fn=substring_dedup._later_windows):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        return original_fn(bucket, window)

    docs = make_documents_df(spark, generate_overlapping_texts())
    expected = collect_sorted_rows(substring_dedup.remove_repeated_windows(docs))
    monkeypatch.setattr(substring_dedup, "_later_windows", fail_first_attempt)
    assert (
        collect_sorted_rows(
            substring_dedup.remove_repeated_windows(docs, bucket_bytes=9000)
        )
        == expected
    )
