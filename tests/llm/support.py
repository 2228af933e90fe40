"""Synthetic test documents and pure-Python reference helpers for the operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Sequence
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from tokenizers import Tokenizer

from hazardcast.llm.tokenizer import read_tokenizer

_SYLLABLES = "ka lo mi ne su ta ri vo de pu é ñu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\x0b\x0c ",
    "one",
    "a " * 700,
    "x" * 3000,
    "\x00" * 120,
    "naïve café   日本語のテキスト 🙂🙂\r\nline\r\nline\r\n\n\n" * 9,
    "it's  <|endoftext|> said,\n <|endoftext|>.",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text from synthetic words that rarely repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def generate_overlapping_texts() -> list[str | None]:
    """Generate duplicates, near-duplicates and periodic texts; about a third share a passage."""
    passage = generate_text(1, 45)
    original = generate_text(2, 150)
    texts = [
        f"{generate_text(n, 12)} {'' if n % 3 else passage}\n{generate_text(-n, 9)}"
        for n in range(3, 93)
    ]
    texts += [original, original, original.replace(" ", "\t "), f"{passage} {passage}"]
    texts += [make_near_duplicate(original, seed, 4) for seed in range(6)]
    texts += [
        original[:49],
        original[:50],
        original[7:58],
        "ab" * 300,
        "ba" * 40,
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    return texts


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of the texts in reverse order, with list indices as ids."""
    ids = pa.array(range(len(texts))[::-1], pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts[::-1], pa.string())})
    return spark.createDataFrame(table).repartition(3)


def read_sample_texts(data_dir: str, table: str = "documents") -> list[str]:
    """Read the texts of a shared sample table, ordered by id. Ids start at 0."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0])["text"].to_pylist()


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def find_repeated_positions(words: Sequence[str], n: int) -> set[int]:
    """Return the word positions covered by n-grams that occur more than once."""
    ngrams = get_ngrams(words, n)
    counts = Counter(ngrams)
    return {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open ``(start, end)`` spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


@cache
def plain_tokenizer(path: str | None = None) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(path))


def capture_executed_plans(spark: SparkSession, action) -> str:
    """Run an action and return the physical plans of its queries, including materialized steps."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    first_id = status_store.executionsList().last().executionId() + 1
    action()
    listener_bus.waitUntilEmpty()
    executions = map(
        status_store.execution,
        range(first_id, status_store.executionsList().last().executionId() + 1),
    )
    return "\n".join(
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )
