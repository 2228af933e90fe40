"""Quality filters that use a suffix array to detect and drop repetitive documents.

Each document's word-level suffixes are sorted. Adjacent suffixes with a long common prefix are
occurrences of the same repeated passage. Passages that cannot be extended left or right are maximal
repeats, and the union of their spans is the repeated part of the document. No shuffle is needed:
each task processes its documents in batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardcast.llm import arrays
from hazardcast.llm.documents import wrap_documents, unwrap_documents
from hazardcast.llm.text import TextBuffer, WordSpans, iter_batch_bounds

# Characters that are frequent in markup and spam but rare in prose.
_SYMBOLS = b"#*$%&|<>"

_COMPARISON_BATCH_SIZE = 2**16

_METRICS_SCHEMA = f"""
    n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, repeat_chars long, longest_repeat long, repeats {arrays.SPANS_TYPE}
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting documents that are too short or too repetitive to train on.

    Attributes:
        min_repeat: Minimum length, in words, for a passage to count as a repeat.
        min_words: Minimum document length in words (base rule).
        max_repeat_percent: Maximum percentage of words inside repeats (base rule).
        max_covered: Maximum fraction of word characters inside repeats.
        max_longest_repeat: Maximum length, in words, of any single repeat.
    """

    min_repeat: int = 8
    min_words: int = 20
    max_repeat_percent: int = 30
    max_covered: float = 0.3
    max_longest_repeat: int = 200


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last token must be a unique sentinel.

    A suffix is skipped once its rank is final, so later passes only process repeated text.
    """
    suffix_array = np.arange(len(tokens))
    rank = np.empty(len(tokens), np.int64)
    unresolved = np.arange(len(tokens))
    keys = tokens
    prefix_len = 1
    while len(unresolved):
        key_order = np.argsort(keys)
        suffixes = suffix_array[unresolved][key_order]
        is_first = arrays.changes(keys[key_order])
        suffix_array[unresolved] = suffixes
        rank[suffixes] = np.maximum.accumulate(unresolved * is_first)
        is_tied = ~arrays.singleton_mask(is_first)
        unresolved = unresolved[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * len(tokens) + rank[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array


def build_lcp_array(tokens: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    Only left-maximal matches are compared directly. Any other match is one token shorter than the
    match at the previous position, which keeps the runtime near linear even for periodic text.
    """
    positions = np.arange(len(tokens))
    predecessor = np.empty_like(suffix_array)
    predecessor[suffix_array] = np.roll(suffix_array, 1)
    left_maximal = tokens[positions - 1] != tokens[predecessor - 1]
    left_maximal[
        suffix_array[arrays.changes(tokens[suffix_array])] + 1 - len(tokens)
    ] = True

    lcp = np.zeros(len(tokens), np.int64)
    active = np.flatnonzero(left_maximal & (predecessor != positions))
    width = 1
    while len(active):
        offsets = lcp[active, None] + np.arange(width)
        suffix_tokens = tokens.take(active[:, None] + offsets, mode="clip")
        matches = suffix_tokens == tokens.take(
            predecessor[active, None] + offsets, mode="clip"
        )
        all_match = matches.all(axis=1)
        lcp[active] += np.where(all_match, width, matches.argmin(axis=1))
        active = active[all_match]
        width = min(2 * width, _COMPARISON_BATCH_SIZE // (len(active) + 1) + 1)
    return (np.maximum.accumulate(positions + lcp) - positions)[suffix_array]


def _find_maximal_repeats(
    words: WordSpans, min_repeat: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, word offset and length of each repeat not inside a longer one."""
    # Give each document its own token ID range and end sentinel so matches cannot cross documents.
    doc_idx, positions = arrays.ragged_indices(words.counts + 1)
    tokens = doc_idx << 32
    tokens[positions < words.counts[doc_idx]] += (
        words.column().dictionary_encode().indices.to_numpy() + 1
    )

    suffix_array = build_suffix_array(tokens)
    lcp = build_lcp_array(tokens, suffix_array)
    match_lengths = np.empty_like(lcp)
    match_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    is_maximal = (match_lengths >= min_repeat) & (
        np.roll(match_lengths, 1) <= match_lengths
    )
    return doc_idx[is_maximal], positions[is_maximal], match_lengths[is_maximal]


def _count_duplicate_lines(words: WordSpans) -> np.ndarray:
    """Count the non-blank lines in each document that duplicate an earlier line."""
    lines = words.texts.words(words.texts.data != 0x0A)
    num_docs = len(words.texts)
    first_word, next_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    doc_idx = np.repeat(np.arange(num_docs), lines.counts)
    line_ids = lines.column().dictionary_encode().indices.to_numpy()
    line_keys = np.sort((doc_idx << 32 | line_ids)[next_word > first_word])
    return np.bincount(line_keys[~arrays.changes(line_keys)] >> 32, minlength=num_docs)


def _compute_metrics(texts: TextBuffer, min_repeat: int) -> pa.StructArray:
    words = texts.words()
    doc_idx, starts, lengths = _find_maximal_repeats(words, min_repeat)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, doc_idx, lengths)

    doc_idx, starts, ends = arrays.merge_spans(doc_idx, starts, starts + lengths)
    first = words.bounds[doc_idx] + starts
    last = words.bounds[doc_idx] + ends - 1
    repeat_mask = arrays.spans_to_mask(
        len(texts.data), words.starts[first], words.ends[last]
    )
    word_char_mask = words.inside & texts.character_starts()
    symbol_mask = np.logical_or.reduce([texts.data == symbol for symbol in _SYMBOLS])
    metrics = {
        "n_words": words.counts,
        "word_chars": arrays.sums(word_char_mask, texts.bounds),
        "n_symbols": arrays.sums(symbol_mask, texts.bounds),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": np.bincount(doc_idx, ends - starts, len(texts)).astype(
            np.int64
        ),
        "repeat_chars": arrays.sums(word_char_mask & repeat_mask, texts.bounds),
        "longest_repeat": longest_repeat,
        "repeats": arrays.build_span_lists(len(texts), doc_idx, starts, ends),
    }
    return pa.record_batch(metrics).to_struct_array()


def _metrics_column(text: Column, min_repeat: int) -> Column:
    @F.arrow_udf(_METRICS_SCHEMA)
    def repetition_measures(texts: pa.Array) -> pa.Array:
        batches = (
            TextBuffer.of(texts[start:end]) for start, end in iter_batch_bounds(texts)
        )
        return pa.concat_arrays(
            [_compute_metrics(batch, min_repeat) for batch in batches]
        )

    return repetition_measures(text)


def _evaluate_rules(docs: DataFrame, rules: RepetitionRules) -> DataFrame:
    if rules.min_repeat < 1:
        raise ValueError("A repeat needs at least one word")
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    passes_rules = (
        ~base_failed
        & (F.col("repeat_chars") <= rules.max_covered * F.col("word_chars"))
        & (F.col("longest_repeat") <= rules.max_longest_repeat)
    )
    return (
        wrap_documents(docs)
        .select(
            "doc_id",
            "row",
            _metrics_column(F.col("text"), rules.min_repeat).alias("measures"),
        )
        .select("doc_id", "row", "measures.*")
        .withColumns({"base_failed": base_failed, "kept": passes_rules})
    )


def judge_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics for each document and evaluate them against ``rules``.

    Words are split on ASCII whitespace. Values exactly at a threshold pass. Null and empty texts
    have zero metrics and fail. Rows are evaluated independently, regardless of ID. Other columns
    are ignored, and empty input produces empty output.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``repeat_chars`` (both include first and overlapping
    occurrences), ``longest_repeat`` and the merged ``repeats`` spans (both in words),
    ``base_failed`` and ``kept``.
    """
    return _evaluate_rules(docs, rules).drop("row")


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass :func:`judge_repetition`, preserving all input columns."""
    return unwrap_documents(_evaluate_rules(docs, rules).filter("kept"), docs)
