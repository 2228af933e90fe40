"""A random forest that separates secrets from false positives, compiled to a column expression.

The forest is trained on labelled findings with MLlib. Its trees are then compiled to conditional
SQL expressions, so candidates can be scored within each document row using only built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardcast.llm.documents import wrap_documents, materialize_and_release_shuffles
from hazardcast.llm.expressions import let_sql

#: Number of context characters on each side of a candidate.
CONTEXT_CHARS = 40

# Words common in placeholders and identifiers. Always included in the dictionary.
CODE_WORDS = """
    access account api auth change client config default dummy example fake get here insert key
    manager name password placeholder redacted replace request sample secret service set test the
    token user value xxx your
""".split()

# Context keywords that indicate a secret, an identifier or digest, or an example value.
_SECRET_WORDS = "secret|token|passw|pwd|credential|auth|bearer|private|key"
_DIGEST_WORDS = (
    r"commit|sha\d|md5|hash|checksum|digest|etag|revision|integrity|uuid|(\b|_)id\b"
)
_EXAMPLE_WORDS = "example|sample|dummy|placeholder|fake|mock"

# Patterns for paths that are unlikely and likely, respectively, to contain live secrets.
_HARMLESS_PATHS = r"test|fixture|example|sample|mock|\.lock$"
_SENSITIVE_PATHS = r"\.env|config|secret|credential|deploy|\.pem$"

_CHARACTER_CLASSES = ("a-z", "A-Z", "0-9", r"\W_")

_SHORTEST_WORD, _LONGEST_WORD = 3, 12


def _matches(text_sql: str, pattern: str) -> str:
    return f"int(coalesce({text_sql}, '') RLIKE r'(?i){pattern}')"


def _match_ratio_sql(pattern: str) -> str:
    return f"regexp_count(finding.value, r'{pattern}') / greatest(length(finding.value), 1)"


def _dictionary_coverage_sql(dictionary: Sequence[str]) -> str:
    """Build SQL for the fraction of the value's bytes inside dictionary words, ignoring case."""
    words = ", ".join(f"'{word}'" for word in dictionary)
    word_lengths = f"sequence({_SHORTEST_WORD}, {_LONGEST_WORD})"
    is_word = f"at + size <= length(bytes) + 1 AND string(substring(bytes, at, size)) IN ({words})"
    longest_match = f"coalesce(array_max(filter({word_lengths}, size -> {is_word})), 0)"
    remaining = "greatest(so_far.ahead, size)"
    coverage = f"""aggregate(
        transform(sequence(1, length(bytes) + 1), at -> {longest_match}),
        struct(0 AS ahead, 0 AS n),
        (so_far, size) -> struct({remaining} - 1 AS ahead, so_far.n + int({remaining} > 0) AS n),
        all_bytes -> all_bytes.n / greatest(length(bytes), 1)
    )"""
    return let_sql("bytes", "binary(lower(finding.value))", coverage)


def _build_feature_expressions(dictionary: Sequence[str]) -> dict[str, str]:
    """Map feature names to SQL expressions on a ``finding`` struct (value, before, after, path)."""
    return {
        "length": "length(finding.value)",
        "class_transitions": _match_ratio_sql(
            "|".join(f"[{c}](?=[^{c}])" for c in _CHARACTER_CLASSES)
        ),
        "digit_transitions": _match_ratio_sql("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "repeated_characters": _match_ratio_sql(r"(.)(?=\1)"),
        "digits": _match_ratio_sql("[0-9]"),
        "capitals": _match_ratio_sql("[A-Z]"),
        "separators": _match_ratio_sql("[-_./]"),
        "dictionary_coverage": _dictionary_coverage_sql(dictionary),
        "harmless_path": _matches("finding.path", _HARMLESS_PATHS),
        "sensitive_path": _matches("finding.path", _SENSITIVE_PATHS),
        "assigned": _matches("finding.before", r"[=:]\s*\W?$"),
        "secret_before": _matches("finding.before", rf"({_SECRET_WORDS})\w*( is)?\W*$"),
        "digest_before": _matches("finding.before", rf"({_DIGEST_WORDS})\w*\W*$"),
        "example_before": _matches("finding.before", rf"({_EXAMPLE_WORDS})(?!\.\w)"),
        "example_after": _matches("finding.after", rf"^\W*({_EXAMPLE_WORDS})"),
    }


def _tree_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the subtree starting at the next line of an MLlib debug string to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{float(line.removeprefix('Predict: '))!r}D"
    feature_idx, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left = _tree_sql(lines, feature_names)
    _ = next(lines)
    right = _tree_sql(lines, feature_names)
    return f"if(features.{feature_names[int(feature_idx)]} <= {threshold}D, {left}, {right})"


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest, stored as its feature dictionary and one SQL expression per tree."""

    dictionary: tuple[str, ...]
    trees: tuple[str, ...]

    def score_sql(self, value: str, before: str, after: str, path: str) -> str:
        """Build SQL for the probability that a candidate is a secret. All arguments are SQL."""
        finding = f"struct({value} AS value, {before} AS before, {after} AS after, {path} AS path)"
        feature_exprs = _build_feature_expressions(self.dictionary).items()
        features = ", ".join(
            f"double({expr}) AS {name}" for name, expr in feature_exprs
        )
        score_sum = f"aggregate(array({', '.join(self.trees)}), 0D, (a, b) -> a + b)"
        mean_score = let_sql(
            "features", f"struct({features})", f"{score_sum} / {len(self.trees)}"
        )
        return let_sql("finding", finding, mean_score)

    def score(self) -> Column:
        """Return the secret probability from ``value``, ``before``, ``after`` and ``path``."""
        return F.expr(self.score_sql("value", "before", "after", "path"))


def find_frequent_words(docs: DataFrame, top_n: int = 1000) -> list[str]:
    """Return the most frequent words of 3 to 12 lowercase ASCII letters in the full corpus."""
    words = wrap_documents(docs).select(F.explode(F.split("text", " ")).alias("word"))
    counts = (
        words.filter(F.octet_length("word").between(_SHORTEST_WORD, _LONGEST_WORD))
        .filter("btrim(word, 'etaoinshrdlcumwfgypbvkjxqz') = ''")
        .groupBy("word")
        .count()
    )
    return [
        row.word
        for row in counts.orderBy(F.desc("count"), "word").limit(top_n).collect()
    ]


def train_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = (),
    max_findings: int = 100_000,
    trees: int = 20,
    depth: int = 7,
    seed: int = 0,
) -> SecretForest:
    """Fit a forest to findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Rows with a null value or label are dropped, and the rest are deterministically sampled down to
    at most ``max_findings``. Regressing on 0/1 labels gives the same splits as Gini impurity, and
    each leaf predicts the fraction of its samples that are secrets.
    """
    valid_words = {
        word.lower() for word in dictionary if word.isascii() and word.isalpha()
    }
    words = tuple(sorted(valid_words.union(CODE_WORDS)))
    features = _build_feature_expressions(words)
    finding_cols = ["value", "before", "after", "path"]
    training_df = materialize_and_release_shuffles(
        findings.dropna(subset=["value", "is_secret"])
        .orderBy(F.xxhash64(F.lit(seed), *finding_cols), "is_secret")
        .limit(max_findings)
        .select(F.struct(*finding_cols).alias("finding"), "is_secret")
        .selectExpr(
            "double(is_secret) AS label",
            *(f"{expr} AS {name}" for name, expr in features.items()),
        )
    )
    if training_df.select("label").distinct().count() < 2:
        raise ValueError("Training needs both secrets and false positives")
    feature_names = list(features)
    forest = RandomForestRegressor(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=3, seed=seed
    )
    model = forest.fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            training_df
        )
    )
    tree_dumps = (tree.toDebugString.splitlines()[1:] for tree in model.trees)
    return SecretForest(
        words, tuple(_tree_sql(iter(lines), feature_names) for lines in tree_dumps)
    )
