"""From raw documents to packed training sequences, with the operators of ``hazardcast.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before it kept. All but
the last return the columns they were given, whatever their names, and no rows give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardcast.llm.decontamination import drop_contaminated
from hazardcast.llm.jaccard import drop_near_duplicates
from hazardcast.llm.packing import pack_pieces
from hazardcast.llm.queries import read_benchmark, read_documents
from hazardcast.llm.repetition import drop_repetitive
from hazardcast.llm.secret_scan import redact_secrets
from hazardcast.sources.results import save_table
from hazardcast.workspace import get_job_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty text) or too repetitive."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and all documents with no words."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the benchmark in ``sf_dir``; null texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows; null texts stay null."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and packed position; null text yields only EOS."""
    return pack_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_redaction", secret_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each as Parquet under its name."""
    docs = read_documents(spark, sf_dir)
    job_dir = get_job_dir(spark, "corpus", output_dir)
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{job_dir}/{name}")
    return docs
