"""Language identification by rank-order profiles.

A profile lists the most frequent n-grams of letters, most frequent first. A
text is in the language whose profile is nearest to its own by out-of-place
distance: the sum, over the text's n-grams, of how far their ranks differ.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 300
LONGEST_GRAM = 3
UNKNOWN = "und"
BITS = 21  # of a code point
COUNTED_CHARS = 500_000  # of one language are counted at once, to bound memory


def letter_table() -> np.ndarray:
    """Whether each code point is a letter; tasks make it once."""
    return np.array([chr(point).isalpha() for point in range(sys.maxunicode + 1)])


def gram_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of up to LONGEST_GRAM letters of a text, in order, and their counts.

    An n-gram is a long of code points, 21 bits each. Letters are lower-cased.
    What stands between two words becomes one space, which longer n-grams include.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "uint32").astype("int64")
    letter = letters[points]
    points = np.where(letter, points, 32)[letter | np.concatenate([[True], letter[:-1]])]
    grams, found = points, [points[points != 32]]
    for n in range(1, LONGEST_GRAM):
        grams = (grams[:-1] << BITS) | points[n:]
        found.append(grams)
    return np.unique(np.concatenate(found), return_counts=True)


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """The profile of each language from documents (text, lang): its n-grams, most frequent first.

    Every row counts, except those without a text or a language. Equal counts
    are ordered by n-gram. A profile has PROFILE_SIZE n-grams at most, so all
    of them together are small.
    """

    def counts(lang: str, texts: list[str], letters: np.ndarray) -> pa.RecordBatch:
        grams, n = gram_counts(" ".join(texts), letters)
        columns = [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, waiting, chars = letter_table(), defaultdict(list), Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                waiting[lang].append(text.as_py())
                chars[lang] += len(waiting[lang][-1])
                if chars[lang] >= COUNTED_CHARS:
                    yield counts(lang, waiting.pop(lang), letters)
                    chars[lang] = 0
        for lang, texts in waiting.items():
            yield counts(lang, texts, letters)

    labelled = docs.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = (
        labelled.mapInArrow(counted, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rank", rank).where(F.col("rank") <= PROFILE_SIZE)
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "gram"))).alias("ranked"))
        .orderBy("lang").collect()
    )
    return {row.lang: np.array([gram for _, gram in row.ranked]) for row in rows}


def identify(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """A struct of lang and score, from 0 (as far from every profile as can be) to 1 (equal to it).

    The language is ``und``, with score 0, for a text that is null or has no
    letter, and if there are no profiles. Equal distances go to the first language by name.
    """
    langs = sorted(profiles)
    ordered = [(profiles[lang][order], order) for lang in langs for order in [np.argsort(profiles[lang])]]

    def nearest(one: str, letters: np.ndarray) -> tuple[str, float]:
        grams, counts = gram_counts(one, letters)
        grams = grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]
        if not langs or not grams.size:
            return UNKNOWN, 0.0
        distances = []
        for known, ranks in ordered:
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            out_of_place = np.abs(ranks[at] - np.arange(len(grams)))
            distances.append(np.where(known[at] == grams, out_of_place, PROFILE_SIZE).sum())
        best = int(np.argmin(distances))
        return langs[best], 1 - float(distances[best]) / (PROFILE_SIZE * len(grams))

    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = letter_table()
        for texts in batches:
            found = [nearest(one.as_py() or "", letters) for one in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
                ["lang", "score"],
            )

    return F.arrow_udf(identified, "lang string, score double")(text)
