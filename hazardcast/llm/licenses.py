"""License detection by patience alignment of documents with license templates.

Words that are unique in both a text window and a template anchor the alignment. The longest
increasing subsequence of anchors is kept and the gaps are aligned the same way, so filled-in names,
comment markers and reflowed lines cost only the words they replace. A prefilter skips windows with
too few template words to reach the minimum coverage, and never drops a match. No shuffle is needed.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazardcast.llm import arrays
from hazardcast.llm.documents import wrap_documents
from hazardcast.llm.license_templates import TEMPLATES, LicenseTemplate
from hazardcast.llm.text import TextBuffer, WordSpans, split_batches

# Maximum length of a match relative to its template.
_MAX_SPAN_RATIO = 1.25

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {"license": "string", "coverage": "double", "start": "int64", "end": "int64"}
    )
)
_RESULT_SCHEMA = """
    doc_id long, matches array<struct<license: string, coverage: double, start: long, end: long>>
"""

IndexPair = tuple[int, int]


def _longest_increasing_subsequence(pairs: Sequence[IndexPair]) -> list[IndexPair]:
    """Return the longest subsequence with increasing second indices, using patience sorting."""
    tails: list[int] = []
    tail_nodes: list[tuple | None] = [None]
    for pair in pairs:
        pos = bisect_left(tails, pair[1])
        tails[pos : pos + 1] = [pair[1]]
        tail_nodes[pos + 1 : pos + 2] = [(pair, tail_nodes[pos])]
    longest, node = [], tail_nodes[-1]
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]


def _index_unique_words(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def patience_alignment(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[IndexPair]:
    """Return the (text, template) index pairs of matching words, increasing in both indices."""
    aligned = []
    gaps = [(0, 0, len(text), len(template))]
    while gaps:
        text_pos, template_pos, text_end, template_end = gaps.pop()
        while (
            text_pos < text_end
            and template_pos < template_end
            and text[text_pos] == template[template_pos]
        ):
            aligned.append((text_pos, template_pos))
            text_pos = text_pos + 1
            template_pos = template_pos + 1
        # A window ends at an arbitrary word, so only match a common suffix that ends at an anchor.
        while (
            text_pos < text_end < len(text)
            and template_pos < template_end
            and text[text_end - 1] == template[template_end - 1]
        ):
            text_end = text_end - 1
            template_end = template_end - 1
            aligned.append((text_end, template_end))
        template_unique = _index_unique_words(template, template_pos, template_end)
        text_unique = _index_unique_words(text, text_pos, text_end).items()
        if anchors := _longest_increasing_subsequence(
            [
                (pos, template_unique[word])
                for word, pos in text_unique
                if word in template_unique
            ]
        ):
            aligned += anchors
            boundaries = [
                (text_pos - 1, template_pos - 1),
                *anchors,
                (text_end, template_end),
            ]
            gaps += [
                (i + 1, j + 1, *gap_end) for (i, j), gap_end in pairwise(boundaries)
            ]
    return sorted(aligned)


def _tokenize_words(column: pa.Array) -> WordSpans:
    """Split text into runs of letters and digits, lowercasing only ASCII to preserve offsets."""
    texts = TextBuffer.of(column)
    data = texts.data | ((texts.data >= 0x41) & (texts.data <= 0x5A)) * np.uint8(0x20)
    is_word_byte = (
        (data >= 0x61) & (data <= 0x7A)
        | (data >= 0x30) & (data <= 0x39)
        | (data >= 0x80)
    )
    # These UTF-8 lead bytes start two- and three-byte punctuation and symbols, e.g. curly quotes.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = (
            False
        )
    return TextBuffer(data, texts.bounds).words(is_word_byte)


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template encoded as word ids.

    A match must align at least ``needed`` words and span at most ``reach`` words.
    """

    license: str
    words: list[int]
    required: set[int]
    needed: int
    reach: int


@dataclass(frozen=True)
class _Match:
    pattern: _CompiledTemplate
    aligned: int
    first: int
    last: int

    def rank(self) -> tuple:
        """Return a best-first sort key, scoring aligned words minus missing and inserted words."""
        missing = len(self.pattern.words) - self.aligned
        inserted = self.last + 1 - self.first - self.aligned
        return missing + inserted - self.aligned, self.pattern.license, self.first


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        def tokenize(text: str) -> list[bytes]:
            return _tokenize_words(pa.array([text])).column().to_pylist()

        word_to_id: dict[bytes, int] = {}
        self._patterns = []
        for template in templates:
            word_ids = [
                word_to_id.setdefault(word, len(word_to_id))
                for word in tokenize(template.text)
            ]
            required_ids = {
                word_to_id.get(word) for word in tokenize(template.required)
            }
            if not word_ids or not required_ids <= set(word_ids):
                raise ValueError(
                    f"A template of {template.license} is empty or lacks a word"
                )
            min_words = math.ceil(min_coverage * len(word_ids))
            max_span = math.ceil(_MAX_SPAN_RATIO * len(word_ids))
            self._patterns.append(
                _CompiledTemplate(
                    template.license, word_ids, required_ids, min_words, max_span
                )
            )
        self._vocabulary = pa.array(list(word_to_id), pa.large_binary())

    def _matches(
        self,
        pattern: _CompiledTemplate,
        word_ids: np.ndarray,
        in_vocab_positions: np.ndarray,
        doc_offsets: np.ndarray,
    ) -> Iterator[_Match]:
        """Yield matches from windows that start on a template word and contain enough of them."""
        template_counts = np.bincount(pattern.words, minlength=len(self._vocabulary))
        hits = in_vocab_positions[template_counts[word_ids[in_vocab_positions]] > 0]
        earliest_ends = hits[pattern.needed - 1 :]
        starts = hits[: len(earliest_ends)]
        starts = starts[earliest_ends - starts < pattern.reach]
        ends = np.minimum(
            starts + pattern.reach,
            doc_offsets[np.searchsorted(doc_offsets, starts, "right")],
        )
        for start, end in zip(starts.tolist(), ends.tolist()):
            window_counts = np.bincount(
                word_ids[start:end] + 1, minlength=len(template_counts) + 1
            )[1:]
            if np.minimum(window_counts, template_counts).sum() < pattern.needed:
                continue
            pairs = patience_alignment(word_ids[start:end].tolist(), pattern.words)
            matched_ids = {pattern.words[pos] for _, pos in pairs}
            if len(pairs) >= pattern.needed and pattern.required <= matched_ids:
                yield _Match(
                    pattern, len(pairs), start + pairs[0][0], start + pairs[-1][0]
                )

    def scan(self, column: pa.Array) -> pa.Array:
        """Return each text's matches ordered by position, keeping the best where they overlap."""
        words = _tokenize_words(column)
        word_ids = (
            pc.index_in(words.column(), self._vocabulary).fill_null(-1).to_numpy()
        )
        in_vocab_positions = np.flatnonzero(word_ids >= 0)
        candidates = chain.from_iterable(
            self._matches(pattern, word_ids, in_vocab_positions, words.bounds)
            for pattern in self._patterns
        )

        is_covered = np.zeros(len(words), bool)
        selected = []
        for match in sorted(candidates, key=_Match.rank):
            if not is_covered[match.first : match.last + 1].any():
                is_covered[match.first : match.last + 1] = True
                selected.append(match)

        char_offsets = arrays.sizes_to_offsets(words.texts.character_starts())
        matches_by_doc = defaultdict(list)
        for match in sorted(selected, key=lambda match: match.first):
            doc_idx = np.searchsorted(words.bounds, match.first, "right") - 1
            span = char_offsets[[words.starts[match.first], words.ends[match.last]]]
            start, end = span - char_offsets[words.texts.bounds[doc_idx]]
            coverage = match.aligned / len(match.pattern.words)
            matches_by_doc[doc_idx].append(
                (match.pattern.license, coverage, start, end)
            )
        return pa.array(
            [matches_by_doc[doc_idx] for doc_idx in range(len(column))], _MATCHES_TYPE
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Detect licenses by matching at least ``min_coverage`` of a template's words, in order.

    Returns one row per input row: ``doc_id``; the ``license`` with the highest coverage (the first
    on a tie, null if none) and its ``coverage``; ``n_matches``; and all ``matches`` with their
    character spans. Null and empty texts match nothing. Rows are scanned independently, regardless
    of id. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("The coverage must be above 0 and at most 1")
    scanner = _LicenseScanner(templates, min_coverage)

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            matches = scanner.scan(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})

    best_index_sql = (
        "int(array_position(matches.coverage, array_max(matches.coverage))) - 1"
    )
    return (
        wrap_documents(docs)
        .drop("row")
        .mapInArrow(scan_batches, _RESULT_SCHEMA)
        .selectExpr(
            "doc_id",
            f"get(matches.license, {best_index_sql}) AS license",
            "array_max(matches.coverage) AS coverage",
            "size(matches) AS n_matches",
            "matches",
        )
    )
