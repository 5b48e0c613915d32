"""Turn documents into token ids, and cut those that exceed a training sequence into pieces."""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyforge.llm.frames import sanitised_text
from tallyforge.llm.words import (
    counts_to_offsets,
    concat_ranges,
    split_batches,
    to_utf8_buffer,
)

# A task encodes this much text at a time, and remembers the ids of this many words from slice to slice.
SLICE_BYTES = 3 << 20
WORD_CACHE_SIZE = 1 << 20

WORDS_PER_CALL = 256
TEXTS_PER_BATCH = 64

# Whether a character that starts with this byte is sure not to be white space, which all lies in ASCII or starts
# with one of the four bytes listed.
_IS_VISIBLE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def _to_string_array(data: bytes, bounds: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )


class Encoder:
    """A tokenizer from its JSON ``definition``. It adds no special tokens, but knows those written in a text.

    Plain byte-level BPE encodes a word the same way wherever it stands, so only words not seen before go
    through it, which is several times faster and gives the same ids. Any other tokenizer sees whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        parts = json.loads(definition)
        added = parts["added_tokens"]
        splitting = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        self._by_word = (
            parts["model"].get("type") == "BPE"
            and not (parts["normalizer"] or parts["model"].get("end_of_word_suffix"))
            and splitting.items() <= (parts["pre_tokenizer"] or {}).items()
            and not any(
                token["lstrip"] or token["rstrip"] or " " in token["content"]
                for token in added
            )
        )
        self._may_start_word = _IS_VISIBLE.copy()
        self._may_start_word[[token["content"].encode()[0] for token in added]] = False
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def _word_starts(self, data: bytes, bounds: np.ndarray) -> np.ndarray:
        """Mark each space before a visible character of the same text that cannot begin an added token."""
        raw = np.frombuffer(data + b"\0", np.uint8)
        marks = raw == 0x20
        spaces = np.flatnonzero(marks)
        marks[spaces[~self._may_start_word[raw[1:][spaces]]]] = False
        marks[bounds[1:] - 1] = False
        return marks

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, np.uint32)], []
        for start in range(0, len(texts), TEXTS_PER_BATCH):
            batch = texts[start : start + TEXTS_PER_BATCH].to_pylist()
            encoded = [
                text.ids
                for text in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            counts += map(len, encoded)
        return np.concatenate(ids), counts_to_offsets(counts)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode runs of words in one call each, and tell their tokens apart by the bytes that they stand for."""
        data, bounds = to_utf8_buffer(words)
        starts_run = ~self._word_starts(data, bounds)[bounds]
        starts_run[::WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(_to_string_array(data, bounds[starts_run]))
        token_bounds = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), bounds
        )
        return pa.ListArray.from_arrays(token_bounds.astype(np.int32), ids)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """The ids of some distinct words. Those remembered are the earliest seen, which include the common ones."""
        places = pc.index_in(self._known_words, words)
        rows = np.full(len(words), -1)
        rows[places.drop_null().to_numpy()] = np.flatnonzero(places.is_valid())
        new = np.flatnonzero(rows < 0)
        rows[new] = len(places) + np.arange(len(new))
        ids = pa.concat_arrays([self._known_ids, self._encode_words(words.take(new))])
        self._known_words = pa.concat_arrays([self._known_words, words.take(new)])[
            :WORD_CACHE_SIZE
        ]
        self._known_ids = ids[:WORD_CACHE_SIZE]
        return ids.take(rows)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text in them."""
        if not self._by_word:
            return self._encode_whole(texts)
        data, bounds = to_utf8_buffer(texts)
        is_cut = self._word_starts(data, bounds)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        words = _to_string_array(data, cuts).dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(cuts, bounds)],
        )


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    pieces = (counts - 1) // capacity + 1
    doc = np.repeat(np.arange(len(counts)), pieces)
    piece = concat_ranges(0, pieces)
    ends = counts[doc] - (pieces[doc] - 1 - piece) * capacity
    lengths = np.minimum(ends, capacity)
    buffers = [
        None,
        pa.py_buffer((4 * counts_to_offsets(lengths)).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc),
            "piece": piece.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Encode every whole ``text``, append ``end_id``, and cut what exceeds ``capacity`` into full pieces.

    Only the first piece of a document may be shorter. Returns ``doc_id``, ``piece`` from 0, its ``start`` in the
    document, its ``length`` and its ``ids`` as little-endian unsigned 32-bit numbers; other columns are ignored. Each
    row is a document of its own, also a repeated one or one without an id. A null or empty text is the end token alone,
    and an empty table has no pieces. The tokenizer's file is read here and sent to the executors.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in split_batches(batches, SLICE_BYTES):
            encoder = encoder or Encoder(definition.value)
            ids, bounds = encoder.encode(batch["text"])
            counts = np.diff(bounds).astype(np.int64) + 1
            yield _split_into_chunks(
                batch["doc_id"], np.insert(ids, bounds[1:], end_id), counts, capacity
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitised_text())
    return texts.mapInArrow(
        encode, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )
