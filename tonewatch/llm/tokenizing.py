"""Documents as token ids, cut into pieces that fit a training sequence."""

import json
import os
from array import array
from collections.abc import Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tonewatch.llm.words import text_or_empty

# These bound a task's memory: the text that it splits at once, and the words whose ids it remembers.
BYTES_PER_BLOCK = 4 << 20
REMEMBERED_WORD_BYTES = 8 << 20
WORDS_PER_RUN, RUNS_PER_CALL = 32, 256

TOKEN_ID = np.dtype("<u4")

# A word ends before these: before a space always, and before a stop if it ends in a letter.
_SPACES, _STOPS = b" \n", b".,:;!?"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: the document's id, ``piece`` from 0, its ``start`` in the document, ``length`` and ``ids``.

    A document is its text's ids, without special tokens, and then ``end_id``; so an empty one is one token. Only
    one of more than ``max_length`` is cut, and only its first piece is shorter than that. ``ids`` holds
    little-endian unsigned 32-bit integers. Every row is a document, whether or not its id is null or repeated.

    A null text is empty, and texts of any length are encoded whole. Other columns are ignored, and no rows give no
    rows. ``tokenizer_file`` is a ``tokenizers`` JSON file. It is read here and sent to the executors.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_type = (
        _WordCachingEncoder
        if _is_plain_byte_level_bpe(json.loads(definition))
        else _Encoder
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_type(definition)
        end = np.array([end_id], TOKEN_ID)
        for block in _rebatch_by_bytes(batches):
            rows = [
                (row, *piece)
                for row, ids in enumerate(encoder.encode(block["text"]))
                for piece in _split_into_pieces(np.concatenate([ids, end]), max_length)
            ]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            row, *columns = map(pa.array, zip(*rows), kinds)
            yield pa.record_batch(
                [block["id"].take(row), *columns],
                ["id", "piece", "start", "length", "ids"],
            )

    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    schema = (
        f"id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    )
    return texts.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def _split_into_pieces(
    ids: np.ndarray, max_length: int
) -> Iterator[tuple[int, int, int, bytes]]:
    start = 0
    for piece, end in enumerate(
        range(len(ids) % max_length or max_length, len(ids) + 1, max_length)
    ):
        yield piece, start, end - start, ids[start:end].tobytes()
        start = end


def _rebatch_by_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about equal bytes, which exceed the limit by one text at most."""
    for batch in filter(len, batches):
        offsets, _ = _to_buffers(batch["text"])
        n_blocks = offsets[-1] // BYTES_PER_BLOCK + 1
        bounds = np.unique(
            np.searchsorted(offsets[:-1], np.linspace(0, offsets[-1] + 1, n_blocks + 1))
        )
        yield from (batch[start:end] for start, end in zip(bounds, bounds[1:]))


def _to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts end to end, and before them the offsets at which they start and the last ends."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Whether this is plain byte-level BPE, in which no token spans the end of a word."""
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    is_plain = not any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    )
    is_byte_level = splitter.get("type") == "ByteLevel" and splitter.get(
        "use_regex", True
    )
    tokens = definition["added_tokens"]
    added = "".join(token["content"] for token in tokens)
    looks_around = any(
        token[flag] for token in tokens for flag in ("lstrip", "rstrip", "single_word")
    )
    has_odd_tokens = (
        looks_around
        or not added.isascii()
        or set(added.encode()) & set(_SPACES + _STOPS)
    )
    changes_text = definition.get("normalizer") or splitter.get("add_prefix_space")
    return is_plain and is_byte_level and not has_odd_tokens and not changes_text


class _Encoder:
    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for text in texts:
            yield np.array(
                self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids,
                TOKEN_ID,
            )


class _WordCachingEncoder(_Encoder):
    """Gives the same ids several times faster, by tokenizing each distinct word only once."""

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.breaks = _build_boundary_table()
        self.words = pa.array([], pa.large_string())
        self.ids = np.zeros(0, TOKEN_ID)
        self.bounds = np.zeros(1, int)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        offsets, data = _to_buffers(texts)
        is_start = self._breaks_in(data)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = _from_buffers(data, starts).dictionary_encode()
        numbers = self._numbers(words.dictionary)[words.indices.to_numpy()]

        ends = self.bounds[1:]
        lengths = np.diff(self.bounds)
        for own in np.split(numbers, np.searchsorted(starts, offsets[1:-1])):
            counts = lengths[own]
            places = np.repeat(ends[own] - np.cumsum(counts), counts)
            yield self.ids[places + np.arange(len(places))]

    def _breaks_in(self, data: np.ndarray) -> np.ndarray:
        """For each place from before the first byte to after the last, whether no token can span it."""
        is_break = np.ones(len(data) + 1, bool)
        is_break[1:-1] = self.breaks.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_break

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The places of distinct words among the remembered ones, once those that are new have been added."""
        n_kept = (
            int(
                np.searchsorted(
                    _to_buffers(self.words)[0], REMEMBERED_WORD_BYTES, "right"
                )
            )
            - 1
        )
        kept = self.words[:n_kept]
        n_ids = self.bounds[n_kept]
        found = pc.index_in(kept, words).fill_null(-1).to_numpy()
        numbers = np.full(len(words), -1)
        numbers[found[found >= 0]] = np.flatnonzero(found >= 0)
        new = words.filter(numbers < 0)
        numbers[numbers < 0] = n_kept + np.arange(len(new))

        ids, ends = self._encode_words(new)
        self.words = pa.concat_arrays([kept, new])
        self.ids = np.concatenate([self.ids[:n_ids], ids])
        self.bounds = np.concatenate([self.bounds[: n_kept + 1], n_ids + ends])
        return numbers

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words end to end, and where each word's end. Words that cannot merge are encoded in runs."""
        offsets, data = _to_buffers(words)
        ends_run = ~self._breaks_in(data)[offsets]
        ends_run[::WORDS_PER_RUN] = ends_run[-1] = True
        runs = _from_buffers(data, offsets[ends_run])
        ids = array("I")
        for start in range(0, len(runs), RUNS_PER_CALL):
            some = runs[start : start + RUNS_PER_CALL].to_pylist()
            for encoding in self.tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
        ids = np.asarray(ids, TOKEN_ID)
        return ids, np.searchsorted(
            np.cumsum(self.token_bytes[ids]), offsets[1:], "right"
        )


def _build_boundary_table() -> np.ndarray:
    """For two adjacent bytes, whether byte-level BPE always splits between them, whatever is around them."""
    ends_of_spaces = [
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    ]
    breaks = np.zeros((256, 256), bool)
    breaks[np.ix_(np.setdiff1d(range(256), ends_of_spaces), list(_SPACES))] = True
    breaks[np.ix_(list(ascii_letters.encode()), list(_STOPS))] = True
    return breaks


def _from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
