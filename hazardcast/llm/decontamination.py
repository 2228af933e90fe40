"""Exact benchmark decontamination over item-sized windows, using only built-in functions.

A passage is a window with the same word count as a benchmark item, or an entire shorter document.
Candidates are found by prefix filtering. To reach the threshold, a passage must contain at least
that fraction of the item's weight, and therefore one of its anchors: the item's rarest shingles,
selected until the remaining weight falls below the threshold. Every document shingle is looked up
among the anchors. All passages around a hit that overlap the item enough are verified by exact
weighted Jaccard similarity, so there are no false negatives, however a passage was edited.

Only the hits are shuffled, never the full corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardcast.llm.documents import (
    with_document_key,
    unwrap_documents,
    materialize_and_release_shuffles,
    exclude_keys,
)
from hazardcast.operators.joins import lookup_join
from hazardcast.session import get_task_count


@dataclass(frozen=True)
class MatchConfig:
    """Configuration for matching passages against benchmark items.

    Words are lower-cased runs of letters and digits.

    Attributes:
        threshold: Minimum weighted Jaccard similarity of the shingles. A shingle's weight is its
            count times the IDF ``ln(1 + items / items containing it)``, which down-weights wording
            common to many items.
        width: Number of words per shingle. An item with fewer words matches nothing.
        index_rows: Approximate number of index entries per broadcast, at about 60 bytes each. A
            larger benchmark is searched in multiple passes.
    """

    threshold: float = 0.8
    width: int = 5
    index_rows: int = 2**21

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.width >= 2):
            raise ValueError(
                "Needs 0 < threshold <= 1 and shingles of two words or more"
            )


def _with_words(df: DataFrame, *keep_columns: str) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    return df.select(*keep_columns, words.alias("words"))


def _shingles_sql(width: int) -> str:
    """Build SQL for the shingles of ``words``, in order."""
    starts = f"sequence(1, greatest(size(words) - {width - 1}, 1))"
    return f"transform({starts}, at -> array_join(slice(words, at, {width}), ' '))"


def _explode_shingle_hashes(df: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per shingle, with its position ``at`` and hash ``probe``."""
    starts = f"if(size(words) >= {width}, sequence(0, size(words) - {width}), NULL)"
    shingle_hash = F.xxhash64(*(F.expr(f"words[at + {n}]") for n in range(width)))
    return df.selectExpr("*", f"explode({starts}) AS at").withColumn(
        "probe", shingle_hash
    )


def _select_anchors(shingles: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the hashes of each item's rarest shingles; any match must contain at least one."""
    weight_window = Window.partitionBy("item").orderBy("weight", F.xxhash64("shingle"))
    return _explode_shingle_hashes(
        shingles.withColumn(
            "rest", F.sum(F.col("weight") * F.col("count")).over(weight_window)
        )
        .filter(F.expr("rest / theirs") >= config.threshold)
        .selectExpr("item", "length", "split(shingle, ' ') AS words"),
        config.width,
    ).select("probe", "item", "length")


def _find_candidate_regions(
    keyed_docs: DataFrame, anchors: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return regions (``words`` from ``origin``) covering all passages with an ``item``'s anchor.

    A region covers as many start positions as the item has words, so each passage is in only one.
    """
    num_passes = anchors.count() // config.index_rows + 1
    shingle_hashes = _explode_shingle_hashes(
        _with_words(keyed_docs, "key"), config.width
    )
    first_start = f"greatest(at + {config.width} - length, 0)"
    last_start = "greatest(least(at, size(words) - length), 0)"
    region_starts = (
        f"sequence({first_start} - {first_start} % length, {last_start}, length)"
    )

    def run_pass(pass_index: int) -> DataFrame:
        pass_anchors = anchors.filter(
            F.pmod(F.xxhash64("item"), F.lit(num_passes)) == pass_index
        )
        return materialize_and_release_shuffles(
            shingle_hashes.join(F.broadcast(pass_anchors), "probe")
            .withColumn("origin", F.explode(F.expr(region_starts)))
            .withColumn("words", F.expr("slice(words, origin + 1, 2 * length - 1)"))
            .select("key", "item", "length", "origin", "words")
            .distinct()
        )

    regions = reduce(lambda a, b: a.union(b), map(run_pass, range(num_passes)))
    # Regions are small but compute-heavy, so size-based partitioning would create too few tasks.
    return regions.repartition(
        get_task_count(keyed_docs.sparkSession), "key", "item", "origin"
    )


def _find_candidate_passages(
    keyed_docs: DataFrame, shingles: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the ``key``, ``start`` and ``words`` of each passage that could match an ``item``."""

    def meets_threshold(weights_sql: str) -> Column:
        total = f"aggregate({weights_sql}, 0L, (total, gain) -> total + gain)"
        return F.expr(f"{total} / theirs") >= config.threshold

    regions = _find_candidate_regions(
        keyed_docs,
        materialize_and_release_shuffles(_select_anchors(shingles, config)),
        config,
    )
    weights = shingles.groupBy("item", "theirs").agg(
        F.expr("map_from_entries(collect_list(struct(shingle, weight))) AS weights")
    )
    # Every occurrence of a shingle adds its weight, giving an upper bound on the overlap.
    weights_sql = f"transform({_shingles_sql(config.width)}, shingle -> coalesce(weights[shingle], 0L))"
    return (
        lookup_join(regions, weights, ["item"], "inner")
        .withColumn("gains", F.expr(weights_sql))
        .filter(meets_threshold("gains"))
        .selectExpr(
            "*", "explode(sequence(0, greatest(size(words) - length, 0))) AS at"
        )
        .filter(meets_threshold(f"slice(gains, at + 1, length - {config.width - 1})"))
        .selectExpr(
            "key",
            "item",
            "origin + at AS start",
            "slice(words, at + 1, length) AS words",
        )
    )


def _count_shingles(
    passages: DataFrame, group_columns: list[str], width: int
) -> DataFrame:
    exploded = passages.selectExpr(
        *group_columns, f"explode({_shingles_sql(width)}) AS shingle"
    )
    return exploded.groupBy(*group_columns, "shingle").count()


def _find_best_matches(
    keyed_docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the best verified passage for each document ``key`` and benchmark item."""
    texts = benchmark.selectExpr("item_id", "make_valid_utf8(text) AS text").distinct()
    items = materialize_and_release_shuffles(
        _with_words(texts, "item_id")
        .filter(F.size("words") >= config.width)
        .selectExpr(
            "*", "size(words) AS length", "monotonically_increasing_id() AS item"
        )
    )
    item_shingles = _count_shingles(items, ["item", "item_id", "length"], config.width)
    item_frequencies = materialize_and_release_shuffles(
        item_shingles.groupBy("shingle").agg(F.count("*").alias("holders"))
    )
    idf = F.log1p(items.count() / F.coalesce("holders", F.lit(1)))
    # Integer sums are order-independent, so ties with the threshold are resolved deterministically.
    weight = F.round(idf * 2**20).cast("long")
    item_shingles = materialize_and_release_shuffles(
        lookup_join(item_shingles, item_frequencies, ["shingle"])
    )
    item_weights = item_shingles.groupBy("item", "item_id").agg(
        F.sum(weight * F.col("count")).alias("theirs")
    )

    shingles = item_shingles.withColumn("weight", weight).join(
        item_weights.drop("item_id"), "item"
    )
    candidates = _find_candidate_passages(keyed_docs, shingles, config).withColumn(
        "n_words", F.size("words")
    )
    passage_keys = ["key", "item", "start", "n_words"]
    passage_counts = lookup_join(
        _count_shingles(candidates, passage_keys, config.width),
        item_frequencies,
        ["shingle"],
    )
    item_counts = item_shingles.selectExpr("item", "shingle", "count AS wanted")
    passage_weights = (
        lookup_join(passage_counts, item_counts, ["item", "shingle"])
        .groupBy(*passage_keys)
        .agg(
            F.sum(weight * F.least("count", F.coalesce("wanted", F.lit(0)))).alias(
                "shared"
            ),
            F.sum(weight * F.col("count")).alias("ours"),
        )
    )
    return (
        lookup_join(passage_weights, item_weights, ["item"], "inner")
        .withColumn("similarity", F.expr("shared / (ours + theirs - shared)"))
        .filter(F.col("similarity") >= config.threshold)
        .groupBy("key", "item", "item_id")
        .agg(F.expr("min(struct(-similarity AS gap, start, n_words)) AS best"))
        .selectExpr(
            "key", "item_id", "best.start", "best.n_words", "-best.gap AS similarity"
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the items of ``benchmark`` (``item_id``, ``text``) in the documents.

    Returns one row per input row: ``doc_id``, ``contaminated``, ``n_items``, the highest
    ``similarity`` (null if clean), and ``leaks``, each item's best passage measured in words (the
    earliest on a tie). Null or empty documents and items never match; duplicate items count once.
    Each row is searched independently, regardless of its id. Other columns are ignored. Empty input
    produces empty output, and an empty benchmark marks every document as clean.
    """
    keyed_docs = with_document_key(docs)
    leak = F.struct("item_id", "start", "n_words", "similarity")
    leaks_agg = F.collect_list(leak).alias("leaks")
    leaks = (
        _find_best_matches(keyed_docs, benchmark, config).groupBy("key").agg(leaks_agg)
    )
    return keyed_docs.join(leaks, "key", "left").selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(array_size(leaks), 0) AS n_items",
        "array_max(leaks.similarity) AS similarity",
        "coalesce(sort_array(leaks), array()) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    keyed_docs = with_document_key(docs)
    return unwrap_documents(
        exclude_keys(keyed_docs, _find_best_matches(keyed_docs, benchmark, config)),
        docs,
    )
