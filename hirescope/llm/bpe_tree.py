"""Byte-pair encoding of whole texts, long ones in parallel, and decoding.

A long text is halved until its leaves are short. Leaves are encoded in
parallel tasks, wherever the cuts fall, and then joined pairwise. At each join
the last ids of the left part and the first ids of the right part are turned
back into text and encoded anew, over a growing window, until both sides agree:

- A window may end where the vocabulary's split pattern always splits, such as
  between a letter and a space. Ids beyond such a place don't depend on it.
- Inside a long run without such places, it may end at an id that both
  encodings share. A sequence of ids is the encoding of a run exactly if each
  two neighbours are the encoding of their own text, so ids on both sides of
  the shared one stay right.

The result equals encoding the text in one piece.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .packing import SPLIT, byte_ranks

#: Texts of more characters are halved.
LEAF_CHARACTERS = 16_384
TEXTS_AT_ONCE = 64
FIRST_WINDOW = 16
#: Ids on each side of a shared one that must belong to the same run of characters.
MARGIN = 12
_RUN = regex.compile(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+|\s+")

_SPACE, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)
#: Kinds of the last byte before and the first byte after a place where the split pattern always splits.
_ALWAYS_SPLIT = np.zeros((5, 5), dtype=bool)
_ALWAYS_SPLIT[[_LETTER, _DIGIT, _SIGN], _SPACE] = True
_ALWAYS_SPLIT[_DIGIT, [_LETTER, _SIGN]] = True
_ALWAYS_SPLIT[[_LETTER, _SIGN], _DIGIT] = True


def _kind(byte: int) -> int:
    char = chr(byte)
    if char in " \t\r\n":
        return _SPACE
    if not "!" <= char <= "~":
        return _OTHER
    return _LETTER if char.isalpha() else _DIGIT if char.isdigit() else _SIGN


class TreeEncoder:
    """Encodes and decodes texts with a byte-level vocabulary, given as the JSON text of its file.

    Special tokens in a text become their own ids. Their names must hold no space or digit.
    """

    def __init__(self, definition: str):
        import tiktoken

        special = {t["content"]: t["id"] for t in json.loads(definition).get("added_tokens", ())}
        ranks = byte_ranks(definition)
        self._encoding = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        tokens = ranks | {name.encode(): i for name, i in special.items()}
        self._first, self._last, self._inside = (np.zeros(max(tokens.values()) + 1, dtype=np.int8) for _ in range(3))
        for token, i in tokens.items():
            self._first[i], self._last[i] = _kind(token[0]), _kind(token[-1])
            self._inside[i] = token[0] & 0xC0 == 0x80  # starts within a character

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode_bytes(ids.tolist()).decode("utf-8", "replace")

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two neighbouring texts as one text."""
        if not len(left) or not len(right):
            return np.concatenate((left, right))
        both, cut, reach = np.concatenate((left, right)), len(left), FIRST_WINDOW
        while True:
            low, high = max(0, cut - reach), min(len(both), cut + reach)
            splits = 1 + low + np.flatnonzero(_ALWAYS_SPLIT[self._last[both[low:high - 1]], self._first[both[low + 1:high]]])
            start, stop = splits[splits < cut][:1], splits[splits > cut][-1:]
            sure_start, sure_stop = len(start) > 0 or low == 0, len(stop) > 0 or high == len(both)
            start, stop = int(start[0]) if len(start) else low, int(stop[0]) if len(stop) else high
            while start > 0 and self._inside[both[start]]:
                start -= 1
            while stop < len(both) and self._inside[both[stop]]:
                stop += 1
            found = self.encode(self.decode(both[start:stop]))
            if (sure_start or start == 0 or self._agree(both, start, start, found[0])) \
                    and (sure_stop or stop == len(both) or self._agree(both, stop, stop - 1, found[-1])):
                return np.concatenate((both[:start], found, both[stop:]))
            reach *= 2

    def _agree(self, ids: np.ndarray, edge: int, shared: int, found: int) -> bool:
        """Whether the window's outermost id stays, amid one run of characters."""
        around = self._encoding.decode_bytes(ids[max(0, edge - MARGIN):edge + MARGIN].tolist())
        return bool(ids[shared] == found and _RUN.fullmatch(around.decode("utf-8", "ignore")))

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """The ids of neighbouring texts as one text, joined pair by pair up a tree."""
        while len(parts) > 1:
            parts = [self.join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]


def halves(text: str, most: int) -> list[str]:
    """The text cut into halves, and these again, until none has more than ``most`` characters."""
    if len(text) <= max(1, most):
        return [text]
    middle = len(text) // 2
    return halves(text[:middle], most) + halves(text[middle:], most)


def _id_lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(r) for r in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))


def _slices(batches: Iterator[pa.RecordBatch], rows: int = TEXTS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encode_texts(docs: DataFrame, tokenizer_json: str, leaf: int = LEAF_CHARACTERS) -> DataFrame:
    """doc_id and ids (array of token ids) of every text.

    docs: doc_id, text; other columns are ignored. A null text counts as empty
    and has no ids. Repeated rows return as often as they occur, an empty table
    gives an empty result. Texts of more than ``leaf`` characters are encoded
    by several tasks; the ids are the same for any ``leaf``.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(tokenizer_json)
        for part in _slices(batches):
            found = _id_lists([encoder.encode(t) for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], found], names=[*part.schema.names[:-1], "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 1):
            leaves = halves(part.column("text")[0].as_py(), leaf)
            for at in range(0, len(leaves), TEXTS_AT_ONCE):
                some = leaves[at:at + TEXTS_AT_ONCE]
                own = (pa.concat_arrays([part.column(name)] * len(some)) for name in ("doc_id", "row"))
                yield pa.RecordBatch.from_arrays([*own, pa.array(range(at, at + len(some)), pa.int32()), pa.array(some)],
                                                 names=["doc_id", "row", "leaf", "text"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row, doc_id, parts = TreeEncoder(tokenizer_json), None, None, []

        def joined() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([doc_id, _id_lists([encoder.join_all(parts)])], names=["doc_id", "ids"])

        for part in _slices(batches, 1):
            own = part.column("row")[0].as_py()
            if parts and own != row:
                yield joined()
                parts = []
            row, doc_id = own, part.column("doc_id")
            parts.append(part.column("ids").flatten().to_numpy())
        if parts:
            yield joined()

    whole = rows.where(F.length("text") <= leaf).mapInArrow(encode, f"doc_id {key}, ids array<int>")
    # The number tells repeated rows apart.
    leaves = rows.where(F.length("text") > leaf).withColumn("row", F.monotonically_increasing_id()) \
        .mapInArrow(cut, f"doc_id {key}, row long, leaf int, text string")
    encoded = leaves.repartition("row", "leaf").mapInArrow(encode, f"doc_id {key}, row long, leaf int, ids array<int>")
    long = encoded.repartition("row").sortWithinPartitions("row", "leaf").mapInArrow(join, f"doc_id {key}, ids array<int>")
    return whole.unionByName(long)


def decode_ids(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id, ids and text: what the ids of every row stand for, special tokens included."""
    key = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(tokenizer_json)
        for part in _slices(batches):
            texts = [encoder.decode(ids.values.to_numpy()) for ids in part.column("ids")]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {key}, ids array<int>, text string")
