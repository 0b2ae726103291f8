"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

Each paragraph is hashed to a wide vector of bits, and a document's fingerprint
is the sum of these vectors. So the order of paragraphs does not matter, and a
paragraph is inserted or deleted by adding or subtracting its vector. Three
counters of 20 bits share each word of a fingerprint, and words add up modulo
2 ** 60. As half the counters of a vector are set at random, the correlation of
two fingerprints also estimates how many paragraphs two documents share.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A paragraph is a line; a longer line is also cut after each word whose hash is 0 modulo PIECE_WORDS. So the words
# decide on the cuts, and an edit changes only the pieces near it, also when it moves the words after it.
PIECE_WORDS = 4
WORD = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
PARAGRAPH = r"[^\x20\x09-\x0D][^\x0A-\x0D]*"

LANES, LANE_BITS, SEEDS = 3, 20, 2
LANE_MASK = (1 << LANE_BITS) - 1
WORD_MASK = (1 << LANES * LANE_BITS) - 1
LOW_BITS = sum(1 << LANE_BITS * lane for lane in range(LANES))
COUNTERS = SEEDS * LANE_BITS * LANES


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: an array of longs, the number of paragraphs first.

    Equal texts have equal fingerprints. Null, empty and blank texts have no
    paragraphs: their fingerprint is all zeros.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    cut = F.transform(words, lambda word: F.when(F.xxhash64(word) % PIECE_WORDS == 0, F.concat(word, F.lit("\n"))).otherwise(word))
    paragraphs = F.regexp_extract_all(F.array_join(cut, ""), F.lit(PARAGRAPH), F.lit(0))

    def summed(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(LANE_BITS - 1)),
            lambda shift: F.aggregate(
                hashes,
                F.lit(0).cast("long"),
                lambda total, h: (total + F.call_function("shiftright", h, shift).bitwiseAND(F.lit(LOW_BITS)))
                .bitwiseAND(F.lit(WORD_MASK)),
            ),
        )

    def vector(pieces: Column) -> Column:
        def words(seed: int) -> Column:
            return _bound(F.transform(pieces, lambda piece: F.xxhash64(piece, F.lit(seed))), summed)

        return F.concat(F.array(F.size(pieces).cast("long")), *map(words, range(SEEDS)))

    return _bound(paragraphs, vector)


def added(one: Column, other: Column) -> Column:
    """The fingerprint of two texts together, from their fingerprints."""
    return F.zip_with(one, other, lambda a, b: (a + b).bitwiseAND(F.lit(WORD_MASK)))


def removed(one: Column, other: Column) -> Column:
    """The fingerprint of a text without some of its paragraphs, from the fingerprints of both."""
    return F.zip_with(one, other, lambda a, b: (a - b).bitwiseAND(F.lit(WORD_MASK)))


def as_text(print_: Column) -> Column:
    """A fingerprint as hexadecimal text, 15 digits for each word."""
    return F.array_join(F.transform(print_, lambda word: F.lpad(F.lower(F.hex(word)), 15, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Cosine likeness of two documents' paragraphs, 0 to 1, estimated from their fingerprints.

    Each counter, doubled and less the number of paragraphs, is a sum of random
    signs, one for each paragraph; products of such sums count shared
    paragraphs. The standard error is about 1 / sqrt(COUNTERS). Equal
    fingerprints have likeness 1, and an empty document is unlike all others.
    """

    def signs(print_: Column) -> Column:
        counts = F.flatten(F.transform(
            F.slice(print_, 2, SEEDS * LANE_BITS),
            lambda word: F.array(*(
                F.shiftright(word, LANE_BITS * lane).bitwiseAND(F.lit(LANE_MASK)) for lane in range(LANES)
            )),
        ))
        return _bound(F.element_at(print_, 1), lambda n: F.transform(counts, lambda c: (c * 2 - n).cast("double")))

    def product(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    def cosine(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        norm = F.sqrt(product(a, a) * product(b, b))
        return F.when(norm > 0, F.greatest(F.least(product(a, b) / norm, F.lit(1.0)), F.lit(0.0))).otherwise(0.0)

    return F.when(one == other, 1.0).otherwise(
        _bound(F.struct(signs(one).alias("a"), signs(other).alias("b")), cosine)
    )
