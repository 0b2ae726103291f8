"""Operators on documents, against plain versions on small made-up tables."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from spendcurve.llm import fingerprint, language, mixing, near_dup, ngram_lm, quality, sharding
from spendcurve.llm.words import run_hashes, word_hashes


def test_shards_keep_equal_texts_together_and_number_them_without_gaps(spark, odd_docs):
    rows = sharding.shard_by_bytes(odd_docs, shards=3).collect()
    assert len(rows) == odd_docs.count()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert len({row.shard for row in rows if row.doc_id in (1, 2)}) == 1
    assert sharding.shard_by_bytes(odd_docs.limit(0), shards=3).count() == 0


@pytest.mark.parametrize("shards", [1, 2, 3, 5, 9])
def test_cuts_have_the_smallest_possible_capacity(spark, shards):
    sizes = [5, 1, 40, 2, 2, 7, 30, 1, 9]
    capacity, starts = sharding.cut_points(spark.createDataFrame(list(enumerate(sizes)), "id int, size long"), shards)

    def largest(cuts):
        return max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))

    best = min(largest(cuts) for n in range(shards) for cuts in combinations(range(1, len(sizes)), n))
    assert capacity == best == largest(starts) and len(starts) < shards


def test_cuts_of_many_gigabytes_are_those_of_small_sizes(spark):
    groups = spark.createDataFrame([(i, 1 + i % 3) for i in range(40)], "id int, size long")
    capacity, starts = sharding.cut_points(groups, 8)
    # Some cuts lie below 2 ** 31 bytes and some above.
    large = groups.withColumn("size", groups["size"] * 80_000_000)
    assert sharding.cut_points(large, 8) == (capacity * 80_000_000, starts) and len(starts) == 7


def test_fingerprints_ignore_order_and_add_up(spark):
    texts = spark.createDataFrame([("a b c d\ne f g h", "e f g h\na b c d\n", "a b c d", "e f g h", None)], "a string, b string, c string, d string, e string")
    row = texts.select(*(fingerprint.fingerprint(F.trim(name)).alias(name) for name in "abcde")).select(
        (F.col("a") == fingerprint.added(F.col("c"), F.col("d"))).alias("adds"),
        (fingerprint.removed(F.col("a"), F.col("d")) == F.col("c")).alias("removes"),
        fingerprint.likeness(F.col("a"), F.col("a")).alias("same"), fingerprint.likeness(F.col("a"), F.col("e")).alias("empty"),
        F.aggregate("e", F.lit(0).cast("long"), lambda t, x: t + x).alias("nothing"),
    ).first()
    assert row.adds and row.removes and row.same == 1 and row.empty == 0 and row.nothing == 0


def test_fingerprints_stay_alike_when_an_edit_moves_the_words_of_a_long_line(spark):
    line = " ".join(f"word{i}" for i in range(800))
    edits = [(line, f"new {line}"), (line, line.replace("word3 ", ""))]
    likeness = fingerprint.likeness(fingerprint.fingerprint(F.col("a")), fingerprint.fingerprint(F.col("b")))
    assert all(row[0] > 0.9 for row in spark.createDataFrame(edits, "a string, b string").select(likeness).collect())


def test_targets_stop_at_the_limit_and_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 100), ("c", 1000), (None, 0)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, (3.0, 1.0, 2.0), 1.5, 2.0).collect()}
    assert targets == pytest.approx({"a": 200, "b": 200, "c": 1400, None: 0})


@pytest.mark.parametrize("n", [1, 2, 7, 100])
def test_permutation_is_one_for_any_size(spark, n):
    places = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(3)).alias("place"))
    assert sorted(r.place for r in places.collect()) == list(range(n))


def test_mix_takes_no_document_too_often_and_is_the_same_each_time(spark, odd_docs):
    runs = [sorted(map(str, mixing.words_taken(mixing.mix_sources(odd_docs, block_words=4)).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == odd_docs.count()
    rows = mixing.words_taken(mixing.mix_sources(odd_docs, block_words=4)).collect()
    assert all(row.taken <= 2 * row.size for row in rows)
    assert mixing.words_taken(mixing.mix_sources(odd_docs.limit(0))).count() == 0


def test_mix_draws_from_any_number_of_sources(spark):
    sizes = spark.range(20_000).selectExpr("CAST(id AS string) AS source", "id % 7 AS source_size")
    targets = mixing.source_targets(sizes, (3.0, 1.0, 2.0), 1.5, 2.0).checkpoint()
    taken = {r.source_no: (r.n, r.most) for r in mixing.drawn_blocks(targets, 2, 100, 1).groupBy("source_no").agg(
        F.count("*").alias("n"), F.max("block").alias("most")
    ).collect()}
    for row in targets.collect():
        blocks = -(-row.source_size // 2)
        quota = round(row.target / row.source_size * blocks) if blocks else 0
        n, most = taken.get(row.source_no, (0, -1))
        assert n == quota and most < max(blocks, 1)


def test_near_duplicates_equal_all_pairs(spark, odd_docs):
    base = [f"w{i}" for i in range(120)]
    copies = [" ".join([*base[:i], *[f"new{i}{k}" for k in range(i % 9)], *base[i:]]) for i in range(40)]
    docs = odd_docs.select("doc_id", "text").where("doc_id IS NOT NULL").distinct().union(
        spark.createDataFrame([(100 + i, text) for i, text in enumerate(copies)], "doc_id long, text string")
    )
    sets = {r.doc_id: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
            for r in docs.collect() for w in [(r.text or "").lower().split()]}
    least = {doc: doc for doc in sets}
    for _ in sets:  # enough rounds for any chain
        for a, b in combinations(sorted(sets), 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    found = near_dup.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == least
    assert {r.doc_id: r.n_shingles for r in found} == {doc: len(s) for doc, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_dup.near_duplicates(odd_docs).count() == odd_docs.count()
    assert near_dup.near_duplicates(docs.limit(0)).count() == 0


def smoothed(grams, context, word):
    """The probability of a word after a context, by the definition: occurrences, and what the shorter context says."""
    if not context:
        words = [n for gram, n in grams.items() if len(gram) == 1]
        return (grams[word,] + 0.1) / (sum(words) + 0.1 * (len(words) + 1))
    prior = ngram_lm.PRIOR_AFTER_ONE if len(context) == 1 else ngram_lm.PRIOR_AFTER_MORE
    return (grams[*context, word] + prior * smoothed(grams, context[1:], word)) / (grams[context] + prior)


@pytest.mark.parametrize("part_bytes", [1 << 20, 40])
def test_scores_follow_the_definition_and_probabilities_add_up(spark, part_bytes):
    texts = ["a b a b c", "a b d", "b a b c", "a b c", None] * 5 + ["e a b", "d d d c"]
    grams = Counter()
    for text in texts:
        words = ["", *(text or "").split(), ""]
        grams.update((word,) for word in words[1:])
        grams.update(zip(words, words[1:]))
        grams.update(zip(words, words[1:-1], words[2:]))
    vocabulary = [gram[0] for gram in grams if len(gram) == 1]
    for context in {gram[:-1] for gram in grams}:
        assert sum(smoothed(grams, context, word) for word in [*vocabulary, "unknown"]) == pytest.approx(1)

    others = ["c a b", "a new b c", "b b b a", "e e", None]
    docs = spark.createDataFrame([(t, True) for t in texts] + [(t, False) for t in others[:3]] + [(t, None) for t in others[3:]], "text string, learn boolean")
    rows = ngram_lm.score(docs, F.col("learn"), chunk_bytes=part_bytes, range_bytes=part_bytes).collect()
    assert Counter(row.text for row in rows) == Counter(texts + others)
    for row in rows:
        words = ["", *(row.text or "").split(), ""]
        expected = sum(math.log10(smoothed(grams, tuple(words[max(0, i - 2):i]), words[i])) for i in range(1, len(words)))
        assert row.score == pytest.approx(expected)
    assert all(row.score == pytest.approx(row.base_score) for row in ngram_lm.score(docs, F.col("learn"), order=1).collect())


def test_word_sequences_count_however_large_the_corpus_is(spark):
    texts = spark.range(33).select(
        "id", F.when(F.col("id") < 3, "x y z").otherwise(F.repeat(F.lit("a "), 100_000)).alias("text")
    )
    row = ngram_lm.score(texts, F.col("id") > 0, chunk_bytes=1 << 18).where("id = 0").first()
    assert row.score > row.base_score + 10


def test_scores_count_every_token(spark, odd_docs):
    train = odd_docs.where("doc_id < 6")
    rows = ngram_lm.score(odd_docs, F.col("doc_id") < 6).collect()
    words = Counter(w for r in train.collect() for w in [*(r.text or "").lower().split(), ""])
    total = sum(words.values()) + 0.1 * (len(words) + 1)
    assert len(rows) == odd_docs.count()
    for row in rows:
        tokens = [*(row.text or "").lower().split(), ""]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in words for w in tokens), sum(words.values()))
        assert row.base_score == pytest.approx(sum(math.log10((words[w] + 0.1) / total) for w in tokens))
    assert ngram_lm.score(odd_docs, F.lit(False)).where("n_known > 0").count() == 0
    assert ngram_lm.score(odd_docs.limit(0), F.lit(True)).count() == 0


def test_language_of_held_out_texts(spark, odd_docs):
    profiles = language.learn_profiles(odd_docs)
    found = {r.doc_id: r.found for r in odd_docs.select("doc_id", language.identify(F.col("text"), profiles).alias("found")).collect()}
    assert [found[i].lang for i in (3, 4, 5, 8)] == [language.UNKNOWN] * 4
    assert found[7].lang == found[None].lang == "de" and found[1].lang == "en"
    assert all(0 <= one.score <= 1 for one in found.values())
    assert language.learn_profiles(odd_docs.limit(0)) == {}


def test_repeated_words_and_lines_are_counted(spark, odd_docs):
    assert quality.repeated_words("a b c d e x a b c d e".split()) == 10
    assert quality.repeated_words("a a a a a a".split()) == 6
    labels = spark.createDataFrame([(1, 1, 0), (7, 1, None), (8, 0, 0)], "doc_id long, quality int, toxic int")
    ratios = quality.learn_ratios(odd_docs, quality.trusted_sample(labels))
    found = {r.doc_id: r.found for r in odd_docs.select("doc_id", quality.assess(F.col("text"), ratios).alias("found")).collect()}
    assert found[1].kept and not found[3].kept and found[3].n_words == 0 and found[9].base_failed
    assert len(word_hashes(b"A b")) == 2 and len(run_hashes(word_hashes(b"a b c"), 5)) == 0
