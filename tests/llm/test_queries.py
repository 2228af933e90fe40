"""Test the corpus queries against their reference SQL and through the CLI."""

import runpy

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hazardcast.llm import queries, statements
from tests.llm.support import (
    make_near_duplicate,
    generate_overlapping_texts,
    generate_text,
)
from tests.support import assert_same_rows

STATEMENTS = {
    queries.jaccard_join: statements.SIMILARITY_CLUSTERS_SQL,
    queries.substring_dedup: statements.SUBSTRING_DEDUP_SQL,
    queries.suffix_dedup: statements.SUFFIX_DEDUP_SQL,
    queries.repetition_rules: statements.REPETITION_METRICS_SQL,
}


@pytest.fixture(scope="module")
def overlapping_data(tmp_path_factory) -> str:
    """Write edge-case and overlapping texts, plus a near-duplicate chain with dissimilar ends."""
    chain = [generate_text(500, 120)]
    for seed in range(6):
        chain.append(make_near_duplicate(chain[-1], seed, 2))
    texts = [*generate_overlapping_texts(), *chain, chain[3].upper()]
    data_dir = tmp_path_factory.mktemp("overlapping")
    table = pa.table({"doc_id": list(range(len(texts))), "text": texts})
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


@pytest.mark.parametrize("data", ["sample_data", "overlapping_data"])
@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = pa.table(conn.sql(STATEMENTS[query]))
    actual = query(spark, data_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_query_runs_from_cli(spark, overlapping_data, tmp_path, monkeypatch):
    output_path = str(tmp_path / "shards")
    args = [
        "jump_shards",
        overlapping_data,
        "--shards",
        "3",
        "--to-parquet",
        output_path,
    ]
    monkeypatch.setattr("sys.argv", ["hazardcast.llm", *args])
    runpy.run_module("hazardcast.llm")
    assert {row.shard for row in spark.read.parquet(output_path).collect()} == {0, 1, 2}
