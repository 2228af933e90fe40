"""Find and redact credentials, in built-in functions only.

Loose patterns find the candidates, and a random forest removes the false positives among them.
Both happen inside each document's row, so scanning and redacting shuffle nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardcast.llm.documents import wrap_documents, unwrap_documents
from hazardcast.llm.expressions import let_sql, running_totals_sql
from hazardcast.llm.secret_examples import generate_synthetic_findings
from hazardcast.llm.secret_model import (
    CONTEXT_CHARS,
    SecretForest,
    find_frequent_words,
    train_forest,
)

MASK = "[SECRET]"

# What may be a secret: the body of a private key, a long run of key characters with any dotted
# parts, or any value of eight characters or more assigned to a credential's name.
_PRIVATE_KEY_PATTERN = (
    r"(?<=\n)(?<=PRIVATE KEY-----\r?\n)[A-Za-z0-9+/=\r\n]{19,}[A-Za-z0-9+/=]"
)
_LONG_TOKEN_PATTERN = r"[\w+/-]{20,}+(?:\.[\w-]{10,}+){0,4}={0,2}"
_ASSIGNED_SECRET_PATTERN = (
    r"(?<=[=:\x22\x27]|[=:] )"
    r"(?<=(?i:password|passwd|pwd|secret|token|key)[\x22\x27]? ?[=:] ?[\x22\x27]?)"
    r"[^\s\x22\x27]{8,}+"
)
_CANDIDATE_PATTERN = rf"(?<![\w+/-])(?:{_PRIVATE_KEY_PATTERN}|{_ASSIGNED_SECRET_PATTERN}|{_LONG_TOKEN_PATTERN})"


def train_default_forest(docs: DataFrame) -> SecretForest:
    """A forest trained on the starter findings, with the corpus's own words as its dictionary."""
    dictionary = find_frequent_words(docs)
    return train_forest(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def _scan_documents(
    docs: DataFrame, forest: SecretForest | None, threshold: float, path: str
) -> DataFrame:
    """Framed rows with a ``scan`` of their ``findings`` and their ``redacted`` text, if any."""
    forest = forest or train_default_forest(docs)
    has_path = path in docs.columns
    rows = (
        wrap_documents(docs, path=path)
        if has_path
        else wrap_documents(docs).withColumn("path", F.lit(""))
    )

    # The text is gaps[0], candidates[0], gaps[1] and so on. A long name is a candidate itself.
    before = f"right(concat_ws('', get(candidates, i - 1), gaps[i]), {CONTEXT_CHARS})"
    after = f"left(gaps[i + 1], {CONTEXT_CHARS})"
    score = forest.score_sql("candidate", before, after, "string(path)")
    is_secret = f"scores[i] >= {float(threshold)}D"
    steps = (
        "transform(candidates, (candidate, i) -> length(gaps[i]) + length(candidate))"
    )
    finding = f"""struct(
        bigint(stop - length(candidates[i])) AS start, bigint(stop) AS end,
        scores[i] AS score, {is_secret} AS is_secret
    )"""
    masked = f"transform(candidates, (value, i) -> if({is_secret}, '{MASK}', value) || gaps[i + 1])"
    scan = f"""struct(
        transform({running_totals_sql(steps)}, (stop, i) -> {finding}) AS findings,
        gaps[0] || array_join({masked}, '') AS redacted
    )"""
    scan = let_sql("scores", f"transform(candidates, (candidate, i) -> {score})", scan)
    scan = let_sql("gaps", f"split(text, r'{_CANDIDATE_PATTERN}')", scan)
    candidates = f"regexp_extract_all(text, r'{_CANDIDATE_PATTERN}', 0)"
    scan = let_sql("candidates", candidates, f"if(size(candidates) > 0, {scan}, NULL)")
    return rows.selectExpr("*", f"{scan} AS scan")


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest | None = None,
    threshold: float = 0.5,
    path: str = "source",
) -> DataFrame:
    """Score every candidate; one that reaches ``threshold``, ties included, is a secret.

    Args:
        forest: A model from ``train_forest``; by default :func:`starter_forest`.
        path: The column that tells where a document came from. It may be null or absent.

    Returns one row per input row: ``doc_id``, ``n_candidates``, ``n_secrets``, and the ``findings``
    with their spans in characters, but never their values. Null and empty texts have none. Each row
    is scanned alone, whatever its id. Other columns are ignored; no rows give no rows.
    """
    return (
        _scan_documents(docs, forest, threshold, path)
        .selectExpr("doc_id", "coalesce(scan.findings, array()) AS findings")
        .selectExpr(
            "doc_id",
            "size(findings) AS n_candidates",
            "size(filter(findings, finding -> finding.is_secret)) AS n_secrets",
            "findings",
        )
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest | None = None,
    threshold: float = 0.5,
    path: str = "source",
) -> DataFrame:
    """All rows and columns, with what :func:`scan_secrets` calls a secret replaced by ``MASK``.

    A column ``n_chars`` is brought up to date where the text changed. Null texts stay null.
    """
    changed = F.expr("array_contains(scan.findings.is_secret, true)")
    values = {"text": F.col("scan.redacted"), "n_chars": F.length("scan.redacted")}
    updates = {
        name: F.when(changed, values[name].cast(kind)).otherwise(F.col(f"row._{place}"))
        for place, (name, kind) in enumerate(docs.dtypes)
        if name == "text" or (name == "n_chars" and kind in ("int", "bigint"))
    }
    return unwrap_documents(
        _scan_documents(docs, forest, threshold, path), docs, **updates
    )
