"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

A signature keeps the least and the greatest value of a document's shingles
under each permutation, so one hash evaluation gives two values. Documents that
agree in a band of values are candidates. To avoid all pairs of a band, its
first document is compared with the others; after linked documents are joined
to components, only pairs from different components are left to compare. Of
these, the join leaves out pairs that have too few shingles in common with any
candidate, or whose one-bit sketches differ too much, and compares the sets of the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcurve.llm.words import run_hashes, word_hashes
from spendcurve.session import require_checkpoint_dir

PERMUTATIONS, BAND_VALUES = 96, 6
BANDS = 2 * PERMUTATIONS // BAND_VALUES
# The few documents that are compared across components get a longer sketch.
LONG_SKETCH_PERMUTATIONS = 1024
# Above this many candidate documents, their texts are found by a shuffle instead of a broadcast of their ids.
BROADCAST_IDS = 500_000

SIGNATURE = "n_shingles long, set_hash long, bands array<long>, sketch array<long>"


def shingles(text: bytes, size: int) -> np.ndarray:
    """The hashes of a text's distinct shingles, sorted; of all its words if they are fewer than ``size``."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words


def factors(permutations: int) -> np.ndarray:
    """Odd numbers, which permute the 64-bit hashes by multiplication."""
    return np.random.default_rng(7).integers(1, 1 << 63, permutations, "uint64") * np.uint64(2) + np.uint64(1)


def least_and_greatest(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least and the greatest value of a set of hashes under each permutation; done in slices to bound memory."""
    low, high = np.full(len(factors), -1, "int64").view("uint64"), np.zeros(len(factors), "uint64")
    for start in range(0, len(values), 1024):
        permuted = values[start:start + 1024, None] * factors
        permuted ^= permuted >> np.uint64(32)
        permuted *= factors[::-1]
        low, high = np.minimum(low, permuted.min(axis=0)), np.maximum(high, permuted.max(axis=0))
    return np.concatenate([low, high])


def band_keys(ends: np.ndarray) -> np.ndarray:
    return run_hashes(ends, BAND_VALUES)[::BAND_VALUES] + np.arange(BANDS, dtype="uint64")


def sketch(ends: np.ndarray) -> np.ndarray:
    """One bit of each value, in words of 64."""
    return np.packbits((ends >> np.uint64(17) & np.uint64(1)).astype("uint8")).view("int64")


def near(bits: int, percent: int) -> Column:
    """Whether the sketches a.sketch and b.sketch of so many bits may belong to sets of the similarity asked for.

    Sets of similarity s differ in (1 - s) / 2 of the bits on average. Pairs
    beyond five standard deviations of that are left out.
    """
    differing = (1 - percent / 100) / 2
    most = bits * differing + 5 * (bits * differing * (1 - differing)) ** 0.5
    return F.expr(" + ".join(f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(bits // 64))) <= int(most)


def sign(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The doc_id and signature of each document; one without words has no bands."""
    chosen = factors(PERMUTATIONS)

    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, hashes, bands, sketches = [], [], [], []
            for text in texts:
                values = shingles(text.as_py() or b"", shingle_words)
                ends = least_and_greatest(values, chosen)
                sizes.append(len(values))
                hashes.append(int((values * chosen[0] ^ values >> np.uint64(31)).sum(dtype="uint64").view("int64")))
                bands.append(band_keys(ends).view("int64") if len(values) else [])
                sketches.append(sketch(ends))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(sketches, pa.list_(pa.int64()))],
                ["n_shingles", "set_hash", "bands", "sketch"],
            )

    return docs.select("doc_id", F.arrow_udf(signed, SIGNATURE)(F.col("text").cast("binary")).alias("s")).select("doc_id", "s.*")


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The doc_id and text of the documents with the given ids (doc_id), once for each id."""
    ids = ids.distinct().checkpoint()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(ids, "doc_id", "left_semi")
    return texts.dropDuplicates(["doc_id"])


def confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (one, other) of doc_id whose whole shingle sets have the similarity asked for, in percent."""

    def alike(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ones, others in batches:
            found = []
            for pair in zip(ones, others):
                a, b = (shingles(text.as_py(), shingle_words) for text in pair)
                both = len(np.intersect1d(a, b, assume_unique=True))
                found.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.array(found, pa.bool_())

    texts = texts_of(docs, pairs.select(F.col("one").alias("doc_id")).union(pairs.select("other")))
    one, other = (texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"{name}_text")) for name in ("one", "other"))
    compared = pairs.join(one, "one").join(other, "other")
    return compared.where(F.arrow_udf(alike, "boolean")("one_text", "other_text")).select("one", "other").checkpoint()


def compared_sets(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """Facts on the sets of documents with the given ids (doc_id), to compare them with each other.

    Returns doc_id, shingles, n (how many), shared (how many another of these documents has too) and a long sketch.
    """
    chosen = factors(LONG_SKETCH_PERMUTATIONS)

    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = [shingles(text.as_py(), shingle_words) for text in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([part.view("int64") for part in values], pa.list_(pa.int64())),
                 pa.array([sketch(least_and_greatest(part, chosen)) for part in values], pa.list_(pa.int64()))],
                ["shingles", "sketch"],
            )

    sets_udf = F.arrow_udf(sets, "shingles array<long>, sketch array<long>")
    known = texts_of(docs, ids).select("doc_id", sets_udf("text").alias("s")).select("doc_id", "s.*").checkpoint()
    own = known.select("doc_id", F.explode("shingles").alias("shingle"))
    common = own.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    shared = own.join(common, "shingle").groupBy("doc_id").agg(F.count("*").alias("shared"))
    return known.join(shared, "doc_id").select("doc_id", "shingles", F.size("shingles").alias("n"), "shared", "sketch")


def components(links: DataFrame) -> DataFrame:
    """The connected components of links (one, other): each linked node and the least node it can reach.

    Alternates two steps until nothing changes: each node links its greater
    neighbours, then its smaller ones, to the least of them. Stars take two
    rounds and chains about as many as the logarithm of their length.
    """
    links = links.where("one <> other").select(F.greatest("one", "other").alias("one"), F.least("one", "other").alias("other"))
    before = None
    while True:
        both = links.union(links.select("other", "one"))
        least = both.groupBy("one").agg(F.least(F.min("other"), F.col("one")).alias("least"))
        links = both.join(least, "one").where("other > one").select(F.col("other").alias("one"), F.col("least").alias("other"))
        least = links.groupBy("one").agg(F.min("other").alias("least"))
        links = links.join(least, "one").select(
            F.explode(F.array(F.struct("one", "least"), F.struct(F.col("other").alias("one"), "least"))).alias("link")
        ).select("link.one", F.col("link.least").alias("other")).where("one <> other").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("one", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("one").alias("node"), F.col("other").alias("component"))
        before = now


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) that are linked by near-equal texts.

    Two documents are linked if their sets of distinct shingles have at least
    ``percent`` of their union in common, A-Z lower-cased. Returns doc_id,
    n_shingles, component_id (the least doc_id that links lead to, its own
    included) and kept (whether that is its own). Equal sets are compared once.
    A text with fewer words than a shingle is one shingle. A null text or one
    without words is linked with nothing. Rows with one doc_id should have one
    text. An empty table gives an empty result; other columns are ignored.
    """
    require_checkpoint_dir(docs.sparkSession)
    signed = sign(docs, shingle_words).checkpoint()
    copies = ["n_shingles", "set_hash"]
    firsts = signed.where("n_shingles > 0").groupBy(*copies).agg(F.min("doc_id").alias("first"))
    own = signed.join(firsts, copies).where("doc_id = first").select("first", "bands", "sketch")
    banded = own.select(F.explode("bands").alias("band"), "first")

    leaders = banded.groupBy("band").agg(F.min("first").alias("one"), F.max("first").alias("last")).where("one < last")
    pairs = banded.join(leaders, "band").where("first > one").select("one", F.col("first").alias("other")).distinct()
    sketches = own.select("first", "sketch")
    pairs = (
        pairs.join(sketches.alias("a"), F.col("one") == F.col("a.first"))
        .join(sketches.alias("b"), (F.col("other") == F.col("b.first")) & near(2 * PERMUTATIONS, percent))
        .select("one", "other").checkpoint()
    )
    links = confirmed(pairs, docs, shingle_words, percent)
    joined = components(links)

    # Bands whose documents are in several components: pairs across them were not compared, unless with the leader.
    placed = banded.join(leaders.select("band"), "band", "left_semi").join(joined, F.col("first") == F.col("node"), "left").select(
        "band", "first", F.coalesce("component", "first").alias("component")
    )
    open_bands = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = placed.join(open_bands.select("band"), "band", "left_semi").checkpoint()
    sets = compared_sets(docs, left.select(F.col("first").alias("doc_id")), shingle_words)
    left = left.join(sets.where(F.col("shared") * 100 >= F.col("n") * percent), F.col("first") == F.col("doc_id"))
    a, b = left.alias("a"), left.alias("b")

    def alike(both: Column) -> Column:
        return both * 100 >= (F.col("a.n") + F.col("b.n") - both) * percent

    across = a.join(
        b,
        (F.col("a.band") == F.col("b.band")) & (F.col("a.component") < F.col("b.component"))
        & alike(F.least("a.shared", "b.shared")) & near(2 * LONG_SKETCH_PERMUTATIONS, percent)
        & alike(F.size(F.array_intersect("a.shingles", "b.shingles"))),
    ).select(F.col("a.first").alias("one"), F.col("b.first").alias("other")).distinct().checkpoint()
    joined = components(links.union(across)) if across.count() else joined

    return (
        signed.select("doc_id", *copies).join(firsts, copies, "left").join(joined, F.col("first") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
