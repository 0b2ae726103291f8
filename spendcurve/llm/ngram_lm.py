"""Log-probabilities of texts under a word n-gram model, as a walk through a weighted backoff automaton.

The states are the word sequences of the training texts that are shorter than
the model's order. A state has an arc for each word that follows it there. The
arc carries the word's smoothed probability and leads to the longest state that
ends with this word. A failure arc leads to the state without the first word and
carries the probability that is left for it. A text is walked once from left to
right: its score is the sum of the logarithms of the arcs taken.

No sequence is too rare for the automaton, so it grows with the corpus and is
never held in one place. Texts are dealt to chunks of bounded size. Each chunk
lists its distinct n-grams; these lists are cut into ranges of their hashes,
whose tasks add up the counts of all chunks and send each chunk those it asked
for. With them, a chunk builds the part of the automaton that its texts touch.

Single words have hashes of 64 bits. Those of longer n-grams are as wide as keeps
the chance that one takes the count of another below one in 2 ** SPARE_BITS.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcurve.llm.words import END, run_hashes, texts_of_hashes

ORDER = 3
PSEUDO_COUNT = 0.1  # of each word, and of one unknown word
# What the next shorter sequence says weighs as much as so many occurrences after one word, and after more words.
PRIOR_AFTER_ONE, PRIOR_AFTER_MORE = 50.0, 2.0
CHUNK_BYTES = 2 << 20  # of texts whose n-grams are looked up together
RANGE_BYTES = 8 << 20  # of texts whose distinct n-grams would fill a range of hashes
LEAST_BITS, SPARE_BITS = 48, 18  # of the hashes of longer n-grams: at least, and beyond those that number the bytes of all texts
OUTPUT = {
    "n_tokens": T.LongType(), "n_known": T.LongType(), "train_tokens": T.LongType(),
    "base_score": T.DoubleType(), "score": T.DoubleType(),
}


def grams_before(hashes: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``: a hash of the n-gram that ends at each token, and whether there is one.

    An n-gram may start with the end of the text before, but does not reach over it.
    """
    before = np.concatenate([np.full(order - 1, END, "uint64"), hashes])
    found, inside = [], np.ones(len(hashes), bool)
    for length in range(1, order + 1):
        if length > 2:
            inside = inside & (before[order + 1 - length:][:len(hashes)] != np.uint64(END))
        found.append((run_hashes(before[order - length:], length), inside))
    return found


def packed(values: np.ndarray) -> bytes:
    """Numbers of 64 bits, compressed. All first bytes stand together, then all second ones, as most bytes of small numbers are 0."""
    return zstandard.compress(values.astype("int64").view("uint8").reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), "uint8").reshape(8, -1).T).view("int64").ravel()


def walk(arcs: list[list[float]], failures: list[list[float]]) -> float:
    """Sum what the arcs of one text carry. Both lists have, for each length of state, an entry for each token; 0 is no arc."""
    total, longest = 0.0, len(arcs) - 1
    state = min(1, longest)  # the end of the text before
    for token in range(len(arcs[0])):
        while state and not arcs[state][token]:
            total += failures[state][token]
            state -= 1
        total += arcs[state][token]
        state = min(state + 1, longest)
    return total


def score(
    docs: DataFrame, is_training: Column, order: int = ORDER, chunk_bytes: int = CHUNK_BYTES, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Score each document (text) by a model of n-grams of up to ``order`` words of those where ``is_training`` holds.

    Returns the columns of the documents, and n_tokens, n_known, train_tokens,
    base_score and score; input columns named like these are replaced. Tokens
    are words and one end for each text, and known ones occur in the training
    texts. Both scores are log10 probabilities of the whole text: base_score by
    the shares of single tokens, score by the walk. A null text counts as an
    empty one, and a null ``is_training`` as false. Repeated rows count and are
    scored each. Without training texts every token is unknown.
    """
    learns = F.coalesce(is_training, F.lit(False))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, ranges = size // chunk_bytes + 1, size // range_bytes + 1
    unused_bits = np.uint64(max(0, 64 - max(LEAST_BITS, SPARE_BITS + size.bit_length())))

    hashed = [name for name, kind in docs.dtypes if "map<" not in kind]
    kept = [name for name in docs.columns if name not in OUTPUT]
    dealt = docs.select(
        F.pmod(F.xxhash64(*hashed), F.lit(chunks)).alias("chunk"), learns.alias("learns"), F.struct(*kept).alias("doc")
    )

    def grams_of(rows: pa.Table) -> tuple[np.ndarray, list[np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
        """The end of each text, where n-grams of each length end, and the distinct words and longer n-grams with their places."""
        hashes, ends = texts_of_hashes(pc.struct_field(rows["doc"], "text").cast(pa.binary()).to_pylist())
        grams = grams_before(hashes, order)
        longer = np.concatenate([np.array([], "uint64"), *(keys[inside] for keys, inside in grams[1:])])
        longer = longer >> unused_bits << unused_bits
        return ends, [inside for _, inside in grams], [np.unique(keys, return_inverse=True) for keys in (hashes, longer)]

    def ask(rows: pa.Table) -> pa.Table:
        ends, insides, (words, longer) = grams_of(rows)
        learned = np.repeat(rows["learns"].to_numpy(), np.diff(ends, prepend=-1))
        longer_learned = np.concatenate([np.array([], bool), *(learned[inside] for inside in insides[1:])])
        parts = []
        for first, (keys, at), counts in ((0, words, learned), (ranges, longer, longer_learned)):
            n = np.bincount(at, counts, len(keys))
            cuts = np.searchsorted((keys >> np.uint64(40)) * np.uint64(ranges) >> np.uint64(24), np.arange(ranges + 1))
            parts += [
                (first + i, packed(np.diff(keys[a:b], prepend=np.uint64(0))), packed(n[a:b]))
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b or first == 0  # every chunk hears of all words
            ]
        chunk = rows["chunk"][0].as_py()
        return pa.table([[chunk] * len(parts), *map(list, zip(*parts))], ["chunk", "range", "keys", "n"])

    def add_up(asked: pa.Table) -> pa.Table:
        lists = [np.cumsum(unpacked(steps.as_py())) for steps in asked["keys"]]
        keys, at = np.unique(np.concatenate(lists), return_inverse=True)
        totals = np.bincount(at, np.concatenate([unpacked(n.as_py()) for n in asked["n"]]), len(keys))
        answers = np.split(totals[at], np.cumsum([len(keys) for keys in lists])[:-1])
        are_words = asked["range"][0].as_py() < ranges
        sums = (int(totals.sum()), int((totals > 0).sum())) if are_words else (0, 0)
        return pa.table(
            [asked["chunk"], asked["range"], list(map(packed, answers)), *([value] * len(answers) for value in sums)],
            ["chunk", "range", "n", "tokens", "distinct"],
        )

    def walked(rows: pa.Table, answers: pa.Table) -> pa.Table:
        ends, insides, (words, longer) = grams_of(rows)
        of_words, of_longer = np.split(
            np.concatenate([unpacked(n.as_py()) for n in answers.sort_by("range")["n"]]).astype("float64"), [len(words[0])]
        )
        counts, found = [of_words[words[1]]], of_longer[longer[1]]
        for inside in insides[1:]:
            counts.append(np.zeros(len(inside)))
            counts[-1][inside], found = np.split(found, [inside.sum()])

        tokens, distinct = pc.sum(answers["tokens"]).as_py(), pc.sum(answers["distinct"]).as_py()
        shares = (counts[0] + PSEUDO_COUNT) / (tokens + PSEUDO_COUNT * (distinct + 1))
        arcs, failures = [np.log10(shares)], [np.zeros(len(shares))]
        for length in range(1, order):
            prior = PRIOR_AFTER_ONE if length == 1 else PRIOR_AFTER_MORE
            of_state = np.roll(counts[length - 1], 1)  # the first text follows an end, as the last token is
            shares = (counts[length] + prior * shares) / (of_state + prior)
            arcs.append(np.where(counts[length] > 0, np.log10(shares), 0))
            failures.append(np.log10(prior / (of_state + prior)))

        starts = np.concatenate([[0], ends[:-1] + 1])
        scores = [
            walk([a[start:end + 1].tolist() for a in arcs], [f[start:end + 1].tolist() for f in failures])
            for start, end in zip(starts, ends)
        ]
        return pa.table({
            "doc": rows["doc"],
            "n_tokens": ends + 1 - starts,
            "n_known": np.add.reduceat((counts[0] > 0).astype("int64"), starts),
            "train_tokens": np.full(len(ends), tokens),
            "base_score": np.add.reduceat(arcs[0], starts),
            "score": pa.array(scores, pa.float64()),
        })

    answers = (
        dealt.groupBy("chunk").applyInArrow(ask, "chunk long, range long, keys binary, n binary")
        .groupBy("range").applyInArrow(add_up, "chunk long, range long, n binary, tokens long, distinct long")
    )
    output = T.StructType([dealt.schema["doc"], *(T.StructField(name, kind) for name, kind in OUTPUT.items())])
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(walked, output).select("doc.*", *OUTPUT)
