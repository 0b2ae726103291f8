"""Each operator applied to its whole table: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcurve.llm import (
    bpe, centroids, chat, fingerprint, language, mixing, near_dup, ngram_lm, quality, rows, sharding, token_counts, url_rules,
    whitening,
)

RANK_FILE, PIECE_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
URL_RULES = [
    url_rules.Rule("net", "/", url_rules.BLOCK),
    url_rules.Rule("example.net", "/en/", url_rules.ALLOW),
    url_rules.Rule("example.com", "/de/", url_rules.BLOCK),
    url_rules.Rule("org", "/fr/", url_rules.ALLOW),
]


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes; equal texts share a shard."""
    return sharding.shard_by_bytes(read(spark, data_dir, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text encoded to token ids and decoded again, as digests."""
    return bpe_digests(read(spark, data_dir, "documents")).drop("text", "lang", "source", "n_chars")


def bpe_digests(docs: DataFrame) -> DataFrame:
    """Add n_tokens, ids_sha256 (decimal ids joined by spaces) and decoded_sha256 to documents (text)."""
    ranks = bpe.read_ranks(tokenizer_file(RANK_FILE))
    encoded = docs.withColumn("ids", bpe.encode(docs.sparkSession, F.col("text"), ranks))
    return encoded.withColumns({
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256),
        "decoded_sha256": F.sha2(bpe.decode(docs.sparkSession, F.col("ids"), ranks), 256),
    }).drop("ids")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept, after learning from the labelled ones what good text is."""
    docs = read(spark, data_dir, "documents")
    ratios = quality.learn_ratios(docs, quality.trusted_sample(read(spark, data_dir, "labels")))
    return docs.select("doc_id", quality.assess(F.col("text"), ratios).alias("found")).select(
        "doc_id", "found.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines", "found.n_repeat_words",
        "found.base_failed", "found.kept", "found.ratio",
    )


def _remainder(divisor: int) -> Column:
    """A fixed way to hold documents out: the checksum of doc_id, modulo a number."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a language model learned from nine in ten of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", (_remainder(10) == 0).alias("held_out"))
    return ngram_lm.score(docs, ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from two in three of them."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", _remainder(3) == 1)
    profiles = language.learn_profiles(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language.identify(F.col("text"), profiles).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, and which documents exceed the limit of tokens."""
    pieces = token_counts.read_pieces(tokenizer_file(PIECE_FILE))
    docs = read(spark, data_dir, "documents")
    return docs.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_counts.token_counts(spark, F.col("text"), pieces, TOKEN_LIMIT).alias("found"),
    ).select("doc_id", "n_bytes", "found.n_tokens", (F.col("found.n_tokens") > TOKEN_LIMIT).alias("over_limit"), "found.fitting_chars")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources meet target weights."""
    return mixing.words_taken(mixing.mix_sources(read(spark, data_dir, "documents")))


def fingerprints_of_edits(docs: DataFrame, edited: Callable[[Column, Column], Column]) -> DataFrame:
    """Fingerprints of documents (doc_id, text) and of their edited texts, and how alike they and the next documents are.

    ``edited`` makes the edited text from a text and that of the next document, by
    doc_id; the first follows the last. Null texts count as empty. Each text is
    read, shuffled and fingerprinted once.
    """
    prints = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash"), fingerprint.fingerprint(F.col("text")).alias("own")
    )
    return rows.with_next(prints, "doc_id", "text_hash", ["text", "own"]).select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), "own", F.col("next.own").alias("next"),
        edited(F.col("text"), F.col("next.text")).alias("edited"),
    ).select("*", fingerprint.fingerprint(F.col("edited")).alias("changed")).select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint.as_text(F.col("own")).alias("fingerprint"),
        fingerprint.as_text(F.col("changed")).alias("edited_fingerprint"),
        fingerprint.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        fingerprint.likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what can be read back from the result.

    The turns and their digest come from the formatted text; the loss text is
    what the loss mask marks in it, unescaped.
    """
    read_back = chat.format_conversations(turns).select(
        "conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"),
        chat.turns_of(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss"),
    )
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents on shingles of four words, and the one of each group to keep."""
    return near_dup.near_duplicates(read(spark, data_dir, "documents"), shingle_words=4)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 16 clusters after three rounds of exact k-means."""
    return centroids.cluster(read(spark, data_dir, "embeddings"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of every page is allowed, by given rules and by rules learned from labelled documents.

    The number that ends a page's path is the doc_id of its document. A page is
    learned from as blocked if its document is labelled toxic or of poor quality.
    """
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(url_rules.address(F.col("url"))["path"], r"/(\d{1,18})(\.html|/)?$", 1)
    labels = read(spark, data_dir, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked"))
    labelled = pages.select("url", number.try_cast("long").alias("doc_id")).join(labels, "doc_id").select("url", "blocked")
    return url_rules.judge(pages, URL_RULES, url_rules.learn_rules(labelled))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 32 strongest principal components, scaled to variance 1."""
    return whitening.whiten(read(spark, data_dir, "embeddings"))
