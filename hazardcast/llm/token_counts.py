"""Token counts per field or section, attributed by the tokens' character offsets.

Encoding sections separately gives incorrect counts because a token can span a section boundary.
Instead, each document is encoded once, as it is for training, and its tokens are interval-joined to
its sections. Both are in the same row, so the join is a binary search and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardcast.llm import arrays
from hazardcast.llm.documents import wrap_documents
from hazardcast.llm.text import TextBuffer, split_batches
from hazardcast.llm.tokenizer import ENCODE_BATCH_BYTES, Encoder, broadcast_encoder

#: Section delimiter patterns. Each match is included in the section it ends.
LINE_END_PATTERN = r"\n+"
SENTENCE_END_PATTERN = r"[.!?]\s+|\n\s*"

#: Rules that map a token's start and end to the character offset that determines its section.
ATTRIBUTION_RULES = {
    "first": lambda starts, ends: starts,
    "middle": lambda starts, ends: (starts + ends) // 2,
    "last": lambda starts, ends: np.maximum(ends - 1, starts),
}

_SECTIONS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"

_RESULT_SCHEMA = """
    doc_id long, section long, name string, start long, end long,
    n_tokens long, n_crossing long, doc_tokens long
"""


def concat_fields(
    docs: DataFrame, fields: Mapping[str, Column], separator: str = "\n"
) -> DataFrame:
    """Concatenate named fields into ``text`` and record their spans in ``sections``.

    Each separator belongs to the preceding field. Null fields are treated as empty strings.
    """
    parts = [F.coalesce(value.cast("string"), F.lit("")) for value in fields.values()]
    parts[:-1] = [F.concat(part, F.lit(separator)) for part in parts[:-1]]
    sections, start = [], F.lit(0)
    for name, part in zip(fields, parts):
        end = start + F.length(part)
        sections.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    return docs.withColumns({"text": F.concat(*parts), "sections": F.array(*sections)})


def _sections_from_delimiter(texts: pa.Array, delimiter: re.Pattern) -> tuple:
    """Return the section count per text, and the flattened section names, starts and ends."""
    ends = [
        sorted({*(match.end() for match in delimiter.finditer(text)), len(text)} - {0})
        for text in texts.to_pylist()
    ]
    starts = np.array(
        [start for doc_ends in ends for start in [0, *doc_ends][:-1]], np.int64
    )
    counts = np.array([len(doc_ends) for doc_ends in ends])
    names = pa.nulls(len(starts), pa.string())
    return (
        counts,
        names,
        starts,
        np.array([end for doc_ends in ends for end in doc_ends], np.int64),
    )


def _sections_from_spans(sections: pa.Array) -> tuple:
    """Convert a column of spans to the format returned by :func:`_sections_from_delimiter`.

    A null start or end defaults to the start or end of the text.
    """
    names, starts, ends = sections.flatten().flatten()
    counts = sections.value_lengths().fill_null(0).to_numpy()
    return (
        counts,
        names,
        starts.fill_null(0).to_numpy(),
        ends.fill_null(2**31).to_numpy(),
    )


def _count_section_tokens(
    batch: pa.RecordBatch, spans: tuple, encoder: Encoder, rule: str
) -> pa.RecordBatch:
    counts, names, starts, ends = spans
    texts = TextBuffer.of(batch["text"])
    lengths = arrays.sums(texts.character_starts(), texts.bounds)

    # Append a default span covering the full text for documents that have no sections.
    doc_idx, section_idx = arrays.ragged_indices(np.maximum(counts, 1))
    span_idx = np.where(
        counts[doc_idx] > 0,
        arrays.sizes_to_offsets(counts)[doc_idx] + section_idx,
        len(starts),
    )
    starts = np.append(starts, 0)[span_idx].clip(0, lengths[doc_idx])
    ends = np.append(ends, 2**31)[span_idx].clip(starts, lengths[doc_idx])

    # Shift each document into a disjoint offset range so the whole batch can be joined at once.
    token_starts, token_ends, bounds = encoder.offsets(texts)
    base_offsets = np.repeat(np.arange(len(texts)) << 32, np.diff(bounds))
    token_starts = base_offsets + token_starts
    token_ends = base_offsets + token_ends
    low = (doc_idx << 32) + starts
    high = (doc_idx << 32) + ends
    token_positions = ATTRIBUTION_RULES[rule](token_starts, token_ends)
    n_overlapping = np.searchsorted(token_starts, high) - np.searchsorted(
        token_ends, low, "right"
    )
    n_contained = np.searchsorted(token_ends, high, "right") - np.searchsorted(
        token_starts, low
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "section": section_idx,
            "name": names.take(pa.array(span_idx, mask=counts[doc_idx] == 0)),
            "start": starts,
            "end": ends,
            "n_tokens": np.searchsorted(token_positions, high)
            - np.searchsorted(token_positions, low),
            "n_crossing": np.where(
                high > low, n_overlapping - np.maximum(n_contained, 0), 0
            ),
            "doc_tokens": np.diff(bounds)[doc_idx],
        }
    )


def count_tokens(
    docs: DataFrame,
    sections: str | None = None,
    delimiter: str = SENTENCE_END_PATTERN,
    rule: str = "middle",
    tokenizer: str | None = None,
) -> DataFrame:
    """Count the tokens in each section of each document.

    Args:
        sections: A column of ``(name, start, end)`` character spans, as produced by
            :func:`concat_fields`. Spans may overlap or leave gaps, and are clipped to the text.
        delimiter: The pattern that ends each unnamed section when ``sections`` is not given.
        rule: Attribute a token to the section containing its ``first``, ``last`` or ``middle``
            character (the later one if there are two middle characters). Counts for sections
            that partition a text therefore sum to the document total.
        tokenizer: The path of a ``tokenizers`` file.

    Returns one row per section: ``doc_id``, zero-based ``section``, ``name``, ``start``, ``end``,
    ``n_tokens``, ``n_crossing`` (partially overlapping tokens) and ``doc_tokens``. A document with
    no sections, such as a null or empty one, is treated as one unnamed section. Rows are counted
    independently, regardless of id. Other columns are ignored, and empty input produces empty output.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of: {', '.join(ATTRIBUTION_RULES)}")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)
    pattern = re.compile(delimiter)

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODE_BATCH_BYTES):
            spans = (
                _sections_from_spans(batch["sections"])
                if sections
                else _sections_from_delimiter(batch["text"], pattern)
            )
            yield _count_section_tokens(batch, spans, get_encoder(), rule)

    if not sections:
        return (
            wrap_documents(docs)
            .select("doc_id", "text")
            .mapInArrow(count_partition_tokens, _RESULT_SCHEMA)
        )
    sections_col = F.col("sections").cast(_SECTIONS_TYPE).alias("sections")
    input_df = wrap_documents(docs, sections=sections).select(
        "doc_id", "text", sections_col
    )
    return input_df.mapInArrow(count_partition_tokens, _RESULT_SCHEMA)
