"""Test encoding, token attribution and packing against reference tokenization of each full text."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazardcast.llm import queries
from hazardcast.llm.packing import pack_sequences, shortest_pack_first
from hazardcast.llm.text import TextBuffer
from hazardcast.llm.token_counts import count_tokens, concat_fields
from hazardcast.llm.tokenizer import ByteLevelEncoder, create_encoder, read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    plain_tokenizer,
    generate_text,
    read_sample_texts,
)

FRAGMENTS = [*" \n\t\r,.'<é5🙂日 \u0085 　 \x1c", "  ", "\n\n", "the", "'s", "A"]
TEXTS = st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=14).map(
    "".join
)
TOKEN_POSITION_RULES = {
    "first": lambda start, end: start,
    "middle": lambda start, end: (start + end) // 2,
    "last": lambda start, end: end - 1,
}


def encode(text, path=None):
    return plain_tokenizer(path).encode(text or "", add_special_tokens=False)


@pytest.fixture(scope="module")
def encoder():
    return create_encoder(read_tokenizer())


@settings(deadline=None, max_examples=600)
@given(texts=st.lists(TEXTS | st.text(max_size=12), min_size=1, max_size=4))
def test_word_cache_preserves_token_ids_and_offsets(encoder, texts):
    assert isinstance(encoder, ByteLevelEncoder)
    batch = TextBuffer.of(pa.array(texts))
    (ids, bounds), (starts, ends, _) = encoder.ids(batch), encoder.offsets(batch)
    for text, lo, hi in zip(texts, bounds, bounds[1:]):
        assert ids[lo:hi].tolist() == encode(text).ids
        assert list(zip(starts[lo:hi], ends[lo:hi])) == encode(text).offsets


def assert_counts(rows, texts, rule="middle", path=None):
    token_offsets = [encode(text, path).offsets for text in texts]
    assert {row.doc_id for row in rows} == set(range(len(texts)))
    for row in rows:
        overlapping = [
            (start, end)
            for start, end in token_offsets[row.doc_id]
            if max(start, row.start) < min(end, row.end)
        ]
        assert row.n_tokens == sum(
            row.start <= TOKEN_POSITION_RULES[rule](*span) < row.end
            for span in overlapping
        )
        assert row.n_crossing == sum(
            start < row.start or end > row.end for start, end in overlapping
        )
        assert row.doc_tokens == len(token_offsets[row.doc_id])


@pytest.mark.parametrize("rule", TOKEN_POSITION_RULES)
def test_custom_sections_allow_overlaps_gaps_and_out_of_range_offsets(spark, rule):
    texts = [
        generate_text(1, 30),
        "internationalization understanding",
        *EDGE_CASE_TEXTS,
    ]
    spans = (
        "(0, 7), (3, 25), (2, 4), (9, 9), (30, 9999), (12, 5), (NULL, 3), (-4, NULL)"
    )
    sections = F.expr(f"transform(array({spans}), s -> struct('part', s.col1, s.col2))")
    docs = make_documents_df(spark, texts).withColumn(
        "parts", F.when(F.col("doc_id") != 5, sections)
    )
    rows = count_tokens(docs, "parts", rule=rule).collect()
    assert len(rows) == 8 * (len(texts) - 1) + 1
    assert_counts(rows, texts, rule)


def test_rule_determines_field_for_boundary_crossing_token(spark):
    fields = {"question": F.lit("Why"), "hint": F.lit(None), "answer": F.lit("because")}
    docs = concat_fields(make_documents_df(spark, ["replaced"]), fields, " ")
    for rule, expected_counts in (("first", [2, 1, 0]), ("last", [2, 0, 1])):
        result = count_tokens(docs, "sections", rule=rule).select("name", "n_tokens")
        assert result.collect() == list(zip(fields, expected_counts))


def test_counts_tokens_with_custom_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["One sentence. And Another!\nLast line", None, generate_text(1, 50)]
    assert_counts(
        count_tokens(make_documents_df(spark, texts), tokenizer=path).collect(),
        texts,
        path=path,
    )


def test_sentence_token_counts_sum_to_document_total(spark, sample_data):
    rows = queries.token_counts(spark, sample_data).collect()
    totals = Counter()
    assert_counts(rows, read_sample_texts(sample_data))
    for row in rows:
        totals[row.doc_id] += row.n_tokens
    assert all(totals[row.doc_id] == row.doc_tokens for row in rows)


@given(st.lists(st.integers(1, 24), max_size=80))
def test_packing_plan_matches_worst_fit_decreasing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 24:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    packs = list(Counter(shortest_pack_first(Counter(lengths), 24)).elements())
    assert sorted(map(sum, packs)) == sorted(pack_sizes)
    assert sorted(length for pack in packs for length in pack) == sorted(lengths)


def test_packing_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**11 // (length + 50) for length in range(1, 1025)}
    patterns = shortest_pack_first(histogram, 1024)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(patterns) <= 3 * 1024 and total_tokens > 0.99 * 1024 * sum(
        patterns.values()
    )


def test_unpacking_sequences_restores_document_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        *(generate_text(n % 40, n % 40) for n in range(100)),
    ]
    sequences = pack_sequences(
        make_documents_df(spark, texts), 64, end_id=7, pad_id=9
    ).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    tokens_by_doc = defaultdict(list)
    for row in sequences:
        token_ids = np.frombuffer(row.ids, "<u4").tolist()
        assert token_ids[row.n_tokens :] == [9] * (64 - row.n_tokens)
        for piece in row.pieces:
            tokens_by_doc[piece.doc_id] += enumerate(
                token_ids[piece.offset :][: piece.length], piece.start
            )
    for doc_id, text in enumerate(texts):
        assert sorted(tokens_by_doc[doc_id]) == list(enumerate([*encode(text).ids, 7]))


def test_packing_query(spark, sample_data):
    token_ids = [
        np.array([*encode(text).ids, 0], "<u4")
        for text in read_sample_texts(sample_data)
    ]
    sequence_lengths = Counter()
    for row in (
        queries.histogram_packing(spark, sample_data).orderBy("offset").collect()
    ):
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start :][: row.length]
        )
        assert (row.doc_tokens, row.offset) == (
            len(token_ids[row.doc_id]),
            sequence_lengths[row.sequence_id],
        )
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 1024
    assert (
        sum(map(len, token_ids))
        == sequence_lengths.total()
        > 0.98 * 1024 * len(sequence_lengths)
    )
