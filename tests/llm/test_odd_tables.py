"""Test every operator with null and duplicate ids, conflicting column names and empty input."""

import re

import pytest

from hazardcast.llm.decontamination import drop_contaminated, find_contamination
from hazardcast.llm.jaccard import drop_near_duplicates, similarity_classes
from hazardcast.llm.licenses import scan_licenses
from hazardcast.llm.packing import pack_pieces
from hazardcast.llm.repetition import drop_repetitive, judge_repetition
from hazardcast.llm.secret_scan import redact_secrets, scan_secrets
from hazardcast.llm.sharding import assign_shards
from hazardcast.llm.substring_dedup import remove_repeated_windows
from hazardcast.llm.suffix_dedup import remove_repeated_bytes
from hazardcast.llm.token_counts import count_tokens
from tests.llm.support import capture_executed_plans, generate_text
from tests.support import collect_sorted_rows

A, B, C = (generate_text(seed, 30) for seed in range(3))
ROWS = [
    (1, A),
    (1, A),
    (1, B),
    (None, A),
    (None, C),
    (2, None),
    (3, ""),
    (-(2**63), "short"),
]
CONFLICTING_COLUMNS = "key row words start length shard count kept scan path ids text.x _0 _1 Sections".split()


def items(docs):
    return docs.sparkSession.createDataFrame([(None, B)], "item_id long, text string")


def collect_ids_where(df, condition):
    return sorted((row.doc_id for row in df.where(condition).collect()), key=str)


# Report test cases: (operator, filter condition, expected ids of the matching rows).
REPORTS = {
    "shards": (lambda docs: assign_shards(docs, 1), "slot < 2", [None, None]),
    "classes": (similarity_classes, "n_links = 2 AND NOT kept", [1, None]),
    "tokens": (count_tokens, "doc_tokens = 0", [2, 3]),
    "secrets": (scan_secrets, "n_candidates > 0", []),
    "licenses": (scan_licenses, "n_matches > 0", []),
    "windows": (remove_repeated_windows, "n_removed = 30", [1, None]),
    "repetition": (judge_repetition, "kept", [1, 1, 1, None, None]),
    "packing": (pack_pieces, "length = 1", [2, 3]),
    "leaks": (lambda docs: find_contamination(docs, items(docs)), "contaminated", [1]),
    "bytes": (remove_repeated_bytes, "size(removed) = 1", [1, None]),
}

# Filter test cases: (operator, indices into ROWS of the rows it should keep).
FILTERS = {
    "repetition": (drop_repetitive, [0, 1, 2, 3, 4]),
    "duplicates": (drop_near_duplicates, [0, 2, 4, 5, 6, 7]),
    "leaks": (lambda docs: drop_contaminated(docs, items(docs)), [0, 1, 3, 4, 5, 6, 7]),
    "secrets": (redact_secrets, range(8)),
}


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.createDataFrame(ROWS, "doc_id long, text string")
    return df.selectExpr(
        *(f"string(NULL) AS `{name}`" for name in CONFLICTING_COLUMNS), "*"
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_return_one_row_per_input_row(spark, docs, name):
    operator, condition, expected_ids = REPORTS[name]
    results = []
    plans = capture_executed_plans(
        spark, lambda: results.append(operator(docs)) or results[0].collect()
    )
    assert (
        results[0].count() == len(ROWS)
        and collect_ids_where(results[0], condition) == expected_ids
    )
    uses_python_udf = bool(re.search("EvalPython|InArrow|InPandas", plans))
    assert uses_python_udf == (name not in ("shards", "secrets", "leaks"))
    assert not re.search("Cartesian|NestedLoop", plans)

    empty_df = operator(docs.where("doc_id = 99"))
    assert empty_df.collect() == [] and empty_df.dtypes == results[0].dtypes


@pytest.mark.parametrize("name", FILTERS)
def test_filters_preserve_all_columns(docs, name):
    operator, expected_indices = FILTERS[name]
    result = operator(docs)
    assert result.dtypes == docs.dtypes
    assert collect_sorted_rows(result) == collect_sorted_rows(
        (None,) * len(CONFLICTING_COLUMNS) + ROWS[i] for i in expected_indices
    )
    assert operator(docs.where("doc_id = 99")).collect() == []


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(x'61FF62') AS text")
    assert remove_repeated_windows(docs).first().text == "a�b"


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="lack the columns: doc_id, text"):
        scan_licenses(spark.range(1))
