"""Encode whole documents to token ids and character offsets that exactly match ``tokenizers``."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from hazardcast.llm.arrays import sizes_to_offsets
from hazardcast.llm.text import TextBuffer

#: Tokenizer file loaded from ``TOKENIZER_DIR`` when the caller does not provide a path.
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

#: Target bytes of text per encoder call.
ENCODE_BATCH_BYTES = 2**21

_MAX_CACHED_WORDS = 2**19
_MAX_CACHED_WORD_BYTES = 64
_WORDS_PER_CALL = 4096


def read_tokenizer(path: str | None = None) -> str:
    """Read the JSON definition from a ``tokenizers`` file."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class Encoder:
    """Encodes with any tokenizer, without truncating, padding or adding special tokens."""

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _encodings(self, texts: TextBuffer) -> tuple[list[Encoding], np.ndarray]:
        strings = texts.column().cast(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch(strings, add_special_tokens=False)
        return encodings, sizes_to_offsets([len(encoding) for encoding in encodings])

    def ids(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's bounds in that array."""
        encodings, bounds = self._encodings(texts)
        return (
            np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
            ),
            bounds,
        )

    def offsets(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's start and end character offsets in its text, and each text's bounds."""
        encodings, bounds = self._encodings(texts)
        spans = np.fromiter(
            chain.from_iterable(encoding.offsets for encoding in encodings),
            (np.int64, 2),
        )
        return spans[:, 0], spans[:, 1], bounds


class ByteLevelEncoder(Encoder):
    """A byte-level BPE encoder that matches :class:`Encoder` but is several times faster.

    Byte-level BPE never merges across certain boundaries, regardless of context. The segments
    between those boundaries are mostly recurring words, so each is encoded once and cached.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._known: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        # Lookup table of bytes that cannot start whitespace (ASCII or Unicode) or an added token.
        self._begins_word = np.arange(256) > 0x20
        self._begins_word[[0xC2, 0xE1, 0xE2, 0xE3]] = False
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._begins_word[token.content.encode()[0]] = False

    @staticmethod
    def suits(config: dict) -> bool:
        """Return whether the tokenizer splits text using only the byte-level pattern."""
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        unsupported_options = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        return (
            (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not (config.get("normalizer") or config.get("post_processor"))
            and not any(model.get(option) for option in unsupported_options)
            and sum(len(token) == 1 for token in model["vocab"]) >= 256
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
                or set(token["content"]) & set(" \n,.")
                for token in config["added_tokens"]
            )
        )

    def _cuts(self, texts: TextBuffer) -> np.ndarray:
        """Return the byte offsets where texts can be split without changing their tokens.

        Splits fall at text boundaries, before a word's leading space, on both sides of its leading
        newline, and before a comma or full stop that follows a lowercase ASCII letter.
        """
        is_split = np.zeros(len(texts.data) + 1, bool)
        is_split[texts.bounds] = True
        current = texts.data[:-1]
        following = texts.data[1:]
        whitespace_idx = np.flatnonzero(
            ((current == 0x20) | (current == 0x0A)) & ~is_split[1:-1]
        )
        whitespace_idx = whitespace_idx[self._begins_word[following[whitespace_idx]]]
        is_split[1:-1] |= (
            (current >= 0x61)
            & (current <= 0x7A)
            & ((following == 0x2C) | (following == 0x2E))
        )
        is_split[whitespace_idx] = is_split[
            whitespace_idx[current[whitespace_idx] == 0x0A] + 1
        ] = True
        return np.flatnonzero(is_split)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode all words in one call, then split the ids by word using token byte lengths."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [[word.decode() for word in words]],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, np.uint32)
        word_offsets = sizes_to_offsets([len(word) for word in words])
        bounds = 4 * np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return (
            TextBuffer(ids.view(np.uint8), bounds)
            .column()
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def _packed_ids(self, words: list[bytes]) -> pa.Array:
        packed = list(map(self._known.get, words))
        cache_misses = [idx for idx, ids in enumerate(packed) if ids is None]
        if len(self._known) + len(cache_misses) > _MAX_CACHED_WORDS:
            self._known.clear()
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            uncached_words = [words[idx] for idx in indices]
            for idx, word, ids in zip(
                indices, uncached_words, self._encode_words(uncached_words)
            ):
                packed[idx] = ids
                if len(word) <= _MAX_CACHED_WORD_BYTES:
                    self._known[word] = ids
        return pa.array(packed, pa.large_binary())

    def ids(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        split_points = self._cuts(texts)
        words = TextBuffer(texts.data, split_points).column().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = TextBuffer.of(self._packed_ids(distinct_words).take(words.indices))
        return (
            packed.data.view(np.uint32),
            packed.bounds[np.searchsorted(split_points, texts.bounds)] // 4,
        )

    def offsets(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, bounds = self.ids(texts)
        byte_offsets = sizes_to_offsets(self._token_bytes[ids])
        byte_to_char = sizes_to_offsets(texts.character_starts())
        text_starts = np.repeat(byte_to_char[texts.bounds[:-1]], np.diff(bounds))
        return (
            byte_to_char[byte_offsets[:-1] + 1] - 1 - text_starts,
            byte_to_char[byte_offsets[1:]] - text_starts,
            bounds,
        )


def create_encoder(definition: str) -> Encoder:
    """Create the fastest encoder that gives exact results for a ``tokenizers`` JSON definition."""
    is_supported = ByteLevelEncoder.suits(json.loads(definition))
    return ByteLevelEncoder(definition) if is_supported else Encoder(definition)


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer definition and return a function that tasks call to get its encoder.

    The file only needs to exist on the driver. Python workers retain broadcast values between
    tasks, so the encoder and its word cache are reused.
    """
    broadcast = spark.sparkContext.broadcast({"definition": read_tokenizer(path)})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = create_encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder
