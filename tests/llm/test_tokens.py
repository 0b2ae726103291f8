"""Token ids and counts against the tokenizers' own libraries."""

import os
import random

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from spendcurve.llm import bpe, queries, token_counts


@pytest.fixture(scope="module")
def texts(odd_docs):
    letters = random.Random(5)
    made_up = ["".join(letters.choice("ab the ing  \n\t.!éß日🙂▁<>/s123\x1c　'") for _ in range(n)) for n in range(1, 200)]
    return [*(row.text for row in odd_docs.collect()), *made_up, "</s><s> <0x0A>", " " * 40 + "b"]


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts):
    ranks = bpe.read_ranks(queries.tokenizer_file(queries.RANK_FILE))
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = (
        spark.createDataFrame([(t,) for t in texts], "text string")
        .withColumn("ids", bpe.encode(spark, F.col("text"), ranks))
        .withColumn("decoded", bpe.decode(spark, F.col("ids"), ranks)).collect()
    )
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_counts_of_texts_and_prefixes_equal_the_library(texts):
    path = queries.tokenizer_file(queries.PIECE_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    counts = token_counts.PrefixCounts(token_counts.read_pieces(path))
    for text in filter(None, texts):
        assert counts.of_text(text, 10 ** 9) == (len(library.encode(text)), len(text))
        short = text[:60]
        fitting = max(i for i in range(len(short) + 1) if len(library.encode(short[:i])) <= 7)
        assert counts.of_text(short, 7)[1] == fitting


def test_words_are_counted_from_their_prefixes_not_encoded_whole(texts, monkeypatch):
    path = queries.tokenizer_file(queries.PIECE_FILE)
    library, pieces = sentencepiece.SentencePieceProcessor(model_file=path), token_counts.read_pieces(path)
    encoded = []
    monkeypatch.setattr(token_counts, "merged", lambda word, ranks: encoded.append(word) or bpe.merged(word, ranks))
    counts = token_counts.PrefixCounts(pieces)
    word = "unbelievably" * 200
    assert counts.of_text(word, 10 ** 9)[0] == len(library.encode(word))
    assert max(map(len, encoded)) <= 2 * max(map(len, pieces))
    assert counts.inside("▁" + word[:50])[1:] == [len(library.encode(word[:i])) or 1 for i in range(51)]
