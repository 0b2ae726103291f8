"""Byte-level BPE: encoding texts by a table of ranked merges, and decoding ids."""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How a text is split before merging; published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A word with the white space before it. The split pattern never looks past its ends, so its ids are the same everywhere.
# Unlike Python, the pattern does not count the characters 1C to 1F as white space.
WORD_PATTERN = r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+"

# Distinct words whose ids a task remembers before it starts anew. It also keeps those of the time before, so its memory is bounded by twice as many.
KNOWN_WORDS = 150_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a .tiktoken file, by token."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merged(word, ranks: dict) -> list:
    """The parts of a word (bytes or a string) after all merges, lowest rank first, then leftmost.

    ``after[i]`` is where the part that follows the one at i starts, so a pair
    in the heap still stands if it ends where it ended when it was added. This
    takes n log n steps, also for a very long word.
    """
    n = len(word)
    after, before = [*range(1, n + 1), 0], list(range(-1, n))
    pairs = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = after[start]
        if after[middle] != end:
            continue
        after[start], after[middle], before[end] = end, -1, start
        for left, right in ((before[start], end), (start, after[end])):
            if left >= 0 and right and (rank := ranks.get(word[left:right])) is not None:
                heappush(pairs, (rank, left, right))
    parts, start = [], 0
    while start < n:
        parts.append(word[start:after[start]])
        start = after[start]
    return parts


def encode(spark: SparkSession, text: Column, ranks: dict[bytes, int]) -> Column:
    """The token ids of a text, an array of ints; none for a null or empty text.

    Special tokens are not recognised: their strings are ordinary text. Each
    distinct word is merged once for as long as a worker knows it.
    """
    shared = spark.sparkContext.broadcast(ranks)

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks, known, earlier = shared.value, {}, {}
        words, pieces = re.compile(WORD_PATTERN).findall, regex.compile(SPLIT_PATTERN).findall

        def merged_ids(word: str) -> bytes:
            parts = (piece.encode() for piece in pieces(word))
            return array("i", [ranks[t] for part in parts for t in ((part,) if part in ranks else merged(part, ranks))]).tobytes()

        for texts in batches:
            ids, ends = bytearray(), array("i", [0])
            for text in texts:
                found = words(text.as_py() or "")
                for word in found:
                    if word not in known:
                        known[word] = earlier.get(word) or merged_ids(word)
                ids += b"".join(map(known.__getitem__, found))
                ends.append(len(ids) // ends.itemsize)
                if len(known) > KNOWN_WORDS:
                    known, earlier = {}, known
            yield pa.ListArray.from_arrays(*(pa.array(np.frombuffer(part, "int32")) for part in (ends, ids)))

    return F.arrow_udf(encoded, "array<int>")(text)


def decode(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for: their tokens one after another; null for null."""
    shared = spark.sparkContext.broadcast([token for token, _ in sorted(ranks.items(), key=lambda item: item[1])])

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(shared.value, pa.binary())
        for lists in batches:
            pieces = tokens.take(lists.flatten())
            # The pieces lie one after another, so a text's bytes reach from its first piece to that of the next text.
            _, starts, data = pieces.buffers()
            starts = np.frombuffer(starts, "int32")[: len(pieces) + 1] if len(pieces) else np.zeros(1, "int32")
            lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            ends = starts[np.concatenate([[0], np.cumsum(lengths)]).astype("int64")]
            whole = pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), data or pa.py_buffer(b"")])
            yield pc.if_else(lists.is_valid(), whole, None)

    return F.arrow_udf(decoded, "binary")(ids)
