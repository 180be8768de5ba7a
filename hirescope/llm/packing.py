"""Packing of tokenised documents into training sequences of a fixed length.

Documents are dealt into groups by a hash of their id. Within a group, every
document is cut into pieces of the sequence length; its last, shorter piece is
placed by first-fit decreasing, with a tournament tree over the free space of
the open sequences. Groups are packed on their own, so a task only holds the
last pieces of one group.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents in one group on average, and at most that many last pieces are placed together.
GROUP_DOCUMENTS = 2000
GROUP_MOST = 4 * GROUP_DOCUMENTS
TEXTS_AT_ONCE = 32

#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


def byte_ranks(definition: str) -> dict[bytes, int]:
    """The ids of a byte-level vocabulary file (JSON) by their bytes, without special tokens.

    Such files write a byte as the character of its number if that is printable
    and no space, and the others in order as the characters from number 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [i for i in range(256) if i not in set(printable)]
    byte = {chr(i): i for i in printable} | {chr(256 + n): i for n, i in enumerate(others)}
    parsed = json.loads(definition)
    special = {t["content"] for t in parsed.get("added_tokens", ())}
    return {bytes(byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}


def text_encoder(definition: str) -> Callable[[str | None], bytes]:
    """From a text to its token ids, as little-endian unsigned 32-bit numbers.

    definition: the JSON text of a byte-level vocabulary file whose ids follow
    the order of its merges. Special tokens in a text become their own ids.
    """
    import tiktoken

    special = {t["content"]: t["id"] for t in json.loads(definition).get("added_tokens", ())}
    encoding = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=byte_ranks(definition), special_tokens=special)
    return lambda text: np.array(encoding.encode(text or "", allowed_special="all"), dtype="<u4").tobytes()


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset within it for every item; no size may exceed the capacity."""
    leaves = 1 << max(1, len(sizes) - 1).bit_length()
    free = [capacity] * (2 * leaves)  # a node holds the largest free space below it
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = 1024, end_id: int = 0,
                   group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Cut every document into pieces and place each piece in a sequence of at most ``length`` ids.

    docs: doc_id, text; other columns are ignored. A null text counts as
    empty. Every document ends with ``end_id``, so an empty one is one id.
    Repeated rows are packed as often as they occur. An empty table gives an
    empty result.

    Returns doc_id, start (ids of the document before the piece), length, ids
    (little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and
    offset, where the pieces of a sequence follow each other without gaps.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, group, sequences, rest = text_encoder(tokenizer_json), None, 0, []

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal sequences
            bins, offsets = first_fit_decreasing(np.array([len(r[3]) // 4 for r in rest]), length)
            first = (group << 32) + sequences
            sequences += int(bins.max()) + 1
            rows = [(*r, first + b, o) for r, b, o in zip(rest, bins.tolist(), offsets.tolist())]
            rest.clear()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=_NAMES)

        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                keys, groups, texts = (c.to_pylist() for c in part.columns)
                rows = []
                for doc_id, own, ids in zip(keys, groups, map(encode, texts)):
                    if rest and (own != group or len(rest) >= GROUP_MOST):
                        yield from placed()
                    if own != group:
                        group, sequences = own, 0
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total - length + 1, length):
                        rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], total,
                                     (group << 32) + sequences, 0))
                        sequences += 1
                    if total % length:
                        start = total - total % length
                        rest.append((doc_id, start, total - start, ids[4 * start:], total))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=_NAMES)
        if rest:
            yield from placed()

    groups = max(1, -(-docs.count() // group_documents))
    # The order makes a repeated task build the same sequences.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(groups)).alias("group"), "text") \
        .repartition("group").sortWithinPartitions("group", "doc_id", F.xxhash64("text"))
    return rows.mapInArrow(pack, SCHEMA)
