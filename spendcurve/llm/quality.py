"""Quality rules: counts that mark broken documents, and likeness to trusted text.

A document's tokens and pairs of tokens are hashed to buckets. Each bucket has a
log-likelihood ratio: how much more often it occurs in trusted documents than
in the whole corpus. A document is kept if its mean ratio reaches a threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
# Added to a bucket's count in trusted text and to the count expected there, so that a rare bucket says little.
SMOOTHING = 5.0
# Labelled documents that trusted text is learned from, at most.
TRUSTED_DOCS = 20_000
LEAST_RATIO = -0.25
LEAST_WORDS, MOST_REPEATED_PERCENT, REPEAT_WINDOW = 10, 20, 5

SYMBOLS = b"#*$%&|<>"
# Runs of letters and digits, and runs of other characters; a character beyond ASCII counts as a letter.
_tokens = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\x20\x09-\x0d]+").findall


def gram_buckets(text: bytes) -> np.ndarray:
    """The buckets of a text's tokens and pairs of tokens, A-Z lower-cased."""
    tokens = np.fromiter(map(crc32, _tokens(text.lower())), "uint64")
    pairs = (tokens[:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[1:] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(32)
    return np.concatenate([tokens, pairs]).astype("int64") & BUCKETS - 1


def trusted_sample(labels: DataFrame, most: int = TRUSTED_DOCS) -> DataFrame:
    """The doc_id of up to ``most`` labelled documents of good quality that are not toxic, chosen by hash."""
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def learn_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of each bucket, from all documents (doc_id, text) and the trusted ones.

    ``trusted`` has a bounded number of doc_id, so it is broadcast. Without any trusted text, all ratios are 0.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), "int64")
        for batch in batches:
            for text, is_trusted in zip(batch["text"], batch["trusted"].to_pylist()):
                found = np.bincount(gram_buckets(text.as_py()), minlength=BUCKETS)
                counts[0] += found
                if is_trusted:
                    counts[1] += found
        used = counts[0].nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in (used, *counts[:, used])], ["bucket", "n", "trusted"])

    flagged = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL").join(
        F.broadcast(trusted.select("doc_id", F.lit(True).alias("trusted"))), "doc_id", "left"
    ).select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    rows = (
        flagged.mapInArrow(counted, "bucket long, n long, trusted long")
        .groupBy("bucket").agg(F.sum("n"), F.sum("trusted")).collect()
    )
    counts = np.zeros((2, BUCKETS))
    for bucket, n, in_trusted in rows:
        counts[:, bucket] = n, in_trusted
    expected = counts[0] / max(counts[0].sum(), 1) * counts[1].sum()
    return np.log((counts[1] + SMOOTHING) / (expected + SMOOTHING))


def repeated_words(words: list[bytes]) -> int:
    """How many words are in a window of REPEAT_WINDOW words that the text has twice or more."""
    hashes = np.fromiter(map(hash, words), "int64").view("uint64")
    starts = len(words) - REPEAT_WINDOW + 1
    if starts < 2:
        return 0
    windows = np.zeros(starts, "uint64")
    for i in range(REPEAT_WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + starts]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, "int64")
    repeats = (counts[which] > 1).nonzero()[0]
    edges[repeats] += 1
    edges[repeats + REPEAT_WINDOW] -= 1
    return int((edges.cumsum() > 0).sum())


def measures(text: bytes, ratios: np.ndarray) -> tuple:
    """The fields of ``assess`` for one text."""
    words, seen, repeated_lines = text.split(), set(), 0
    for line in text.split(b"\n"):
        if line.strip():
            repeated_lines += line in seen
            seen.add(line)
    word_chars = len(b"".join(words).decode("utf-8", "replace"))
    repeats = repeated_words(words)
    failed = len(words) < LEAST_WORDS or 100 * repeats > MOST_REPEATED_PERCENT * len(words)
    buckets = gram_buckets(text)
    ratio = float(ratios[buckets].mean()) if buckets.size else 0.0
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), word_chars, symbols, repeated_lines, repeats, failed, ratio, not failed and ratio >= LEAST_RATIO


FIELDS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "ratio": pa.float64(), "kept": pa.bool_(),
}


def assess(text: Column, ratios: np.ndarray) -> Column:
    """A struct with a text's counts, its mean log-likelihood ratio, and whether to keep it.

    A null text counts as an empty one: it has no words, so it fails and is not kept.
    """

    def assessed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [measures(text.as_py() or b"", ratios) for text in texts]
            columns = zip(*rows) if rows else [()] * len(FIELDS)
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, FIELDS.values())], list(FIELDS))

    types = {pa.int64(): "long", pa.bool_(): "boolean", pa.float64(): "double"}
    return F.arrow_udf(assessed, ", ".join(f"{name} {types[t]}" for name, t in FIELDS.items()))(text.cast("binary"))
