"""Test secret scanning: features, random forest held-out accuracy, spans and redaction."""

import hashlib
import os

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from hazardcast.llm import queries, secret_model
from hazardcast.llm.secret_examples import generate_synthetic_findings
from hazardcast.llm.secret_model import find_frequent_words, train_forest
from hazardcast.llm.secret_scan import MASK, redact_secrets, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    read_sample_texts,
)
from tests.support import get_final_plan

WORDS = "the and with from that house inter national station under stand counter ation".split()

# All keys and passwords in this module are fake test values.
HEX = hashlib.sha1(b"made up").hexdigest()
RANDOM = "q7Zr2LxV9mKd4TnB8wYc1HsF6pGj3AeU"
SECRETS = [
    ('token = "', HEX, '"'),
    ("export API_KEY=", RANDOM, ""),
    ("STORE_SECRET_ACCESS_KEY=", HEX, ""),
    ('{"password": "', "x9!Kq2#vLm4z", '"}'),
    ("Authorization: Bearer ", f"{RANDOM}.{RANDOM[::-1]}", ""),
    ("I pasted ", f"ghp_{RANDOM}", " by mistake"),
    ("-----BEGIN RSA PRIVATE KEY-----\n", "\n".join([RANDOM * 2] * 9), "\n-----END"),
]
NON_SECRETS = [
    f"fixed in commit {HEX}",
    f"sha256: {HEX}{HEX[:24]}",
    'api_key = "your_api_key_here_replace"',
    'password = "xxxxxxxxxxxxxxxx"',
    "see AbstractRequestServiceManager for counterinternationalization",
    f'example token = "{HEX}"',
    "request_id=123e4567-e89b-12d3-a456-426614174000",
    "-" * 60,
    "https://docs.example.org/guide/getting-started/installation",
]


@pytest.fixture(scope="module")
def forest(spark):
    return train_forest(generate_synthetic_findings(spark, WORDS), WORDS)


def test_held_out_accuracy(spark, forest):
    findings_df = generate_synthetic_findings(spark, WORDS, seed=1)
    prediction = (forest.score() >= 0.5).cast("int")
    positive_rates = dict(
        findings_df.groupBy("is_secret").agg(F.avg(prediction)).collect()
    )
    assert positive_rates[True] > 0.97 and positive_rates[False] < 0.03


def test_extracts_features_from_finding(spark):
    finding_expr = "struct('myHouse_42xx' AS value, 'token = ' AS before, '' AS after, 'tests' AS path)"
    features = secret_model._build_feature_expressions(["house", "use"])
    row = (
        spark.sql(f"SELECT {finding_expr} AS finding")
        .selectExpr(*features.values())
        .first()
    )
    ratios = [count / 12 for count in (5, 1, 1, 2, 1, 1, 5)]
    assert list(row) == pytest.approx([12, *ratios, 1, 0, 1, 1, 0, 0, 0])


def test_tree_sql_matches_mllib_predictions(spark):
    train_df = spark.range(500).selectExpr(
        "id % 17 / 1000 AS a", "id % 5 AS b", "sin(id) AS label"
    )
    train_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        train_df
    )
    tree = DecisionTreeRegressor().fit(train_df)
    sql = secret_model._tree_sql(iter(tree.toDebugString.splitlines()[1:]), ["a", "b"])
    scored_df = tree.transform(train_df).withColumn("features", F.struct("a", "b"))
    assert scored_df.filter(f"prediction = {sql}").count() == 500


def test_custom_training_labels_determine_predictions(spark):
    relabeled_df = generate_synthetic_findings(spark, count=1400).withColumn(
        "is_secret", F.expr("NOT is_secret")
    )
    inverted_forest = train_forest(relabeled_df, max_findings=1000, trees=5)
    docs = make_documents_df(spark, ["".join(SECRETS[0]), NON_SECRETS[0]])
    assert [
        row.n_secrets
        for row in collect_sorted_by_id(scan_secrets(docs, inverted_forest))
    ] == [0, 1]
    with pytest.raises(ValueError, match="both secrets and false positives"):
        train_forest(relabeled_df.filter("is_secret"))


def test_redacts_secrets_and_preserves_non_secrets(spark, forest):
    def build_text(prefix, value, suffix):
        return f"🙂 {generate_text(1, 9)} {prefix}{value}{suffix} {generate_text(2, 9)}"

    texts = [build_text(*secret) for secret in SECRETS] + NON_SECRETS + EDGE_CASE_TEXTS
    docs = make_documents_df(spark, texts).withColumn("n_chars", F.length("text"))
    expected = [
        build_text(prefix, MASK, suffix) for prefix, _, suffix in SECRETS
    ] + texts[len(SECRETS) :]
    redacted = collect_sorted_by_id(redact_secrets(docs, forest))
    assert [row.text for row in redacted] == expected
    assert all(row.n_chars == len(row.text) for row in redacted if row.text is not None)
    assert all(
        row.n_candidates
        for row in collect_sorted_by_id(scan_secrets(docs, forest))[
            : -len(EDGE_CASE_TEXTS)
        ]
    )


def test_file_path_affects_classification(spark, forest):
    rows = [
        (doc_id, "".join(SECRETS[0]), path)
        for doc_id, path in enumerate(["tests/a.py", "app.py", None])
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string")
    assert [
        row.n_secrets
        for row in collect_sorted_by_id(scan_secrets(docs, forest, path="file"))
    ] == [0, 1, 1]


def test_spans_are_correct_for_many_and_long_candidates(spark, forest):
    secrets = [hashlib.sha1(bytes(n)).hexdigest() for n in range(2000)] + [
        RANDOM * 5000
    ]
    text = "".join(
        f'{generate_text(n, n % 7)} secret = "{secret}"\n'
        for n, secret in enumerate(secrets)
    )
    (row,) = scan_secrets(make_documents_df(spark, [text]), forest).collect()
    assert [
        text[finding.start : finding.end]
        for finding in row.findings
        if finding.is_secret
    ] == secrets


def test_word_frequencies_are_aggregated_across_documents(spark):
    docs = make_documents_df(
        spark, ["one two two Two two. to", None, "three one three one it's"]
    )
    assert find_frequent_words(docs, 3) == ["one", "three", "two"]


def test_query_detects_token_assignments_without_shuffle(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    result = queries.secret_scan(spark, data_dir)
    expected = [text.lower().count('token = "') for text in read_sample_texts(data_dir)]
    assert (
        any(expected)
        and [row.n_secrets for row in collect_sorted_by_id(result)] == expected
    )
    assert "Exchange" not in get_final_plan(result)
