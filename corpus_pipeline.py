"""A training corpus from raw documents, in five stages.

Each stage is a function of (spark, docs, data_dir) and works on all documents
(doc_id, text, lang, source, n_chars) that the stage before it kept. The last
one returns token ids. ``run`` applies them to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcurve.llm import bpe, language, mixing, near_dup, quality
from spendcurve.llm.queries import RANK_FILE, read, tokenizer_file

LEAST_LIKENESS = 0.2
BATCH_BYTES = "4m"


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python functions in batches of this size, as thousands of long ones take much memory at once.

    The setting stays in the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents are in.

    Leaves out texts without letters, null and empty ones among them, and those
    unlike every language. Without labelled documents, none is left.
    """
    small_batches(spark)
    found = language.identify(F.col("text"), language.learn_profiles(docs))
    judged = docs.select(F.struct("*").alias("doc"), found.alias("found"))
    return judged.where((F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") >= LEAST_LIKENESS)).select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null, empty and very short texts fail them."""
    small_batches(spark)
    ratios = quality.learn_ratios(docs, quality.trusted_sample(read(spark, data_dir, "labels")))
    judged = docs.select(F.struct("*").alias("doc"), quality.assess(F.col("text"), ratios).alias("found"))
    return judged.where("found.kept").select("doc.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the least doc_id.

    Documents without a doc_id stay, as do rows that repeat a doc_id which is kept.
    """
    small_batches(spark)
    left_out = near_dup.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(left_out, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice.

    A document of which the mix takes only part is in the result with that
    probability, decided by a hash. Texts without words have no part in a mix.
    Equal rows share what is taken of them.
    """
    key = F.xxhash64(*docs.columns)
    taken = mixing.words_taken(mixing.mix_sources(docs.select(key.alias("doc_id"), "text", "source")))
    share = taken.groupBy(F.col("doc_id").alias("key")).agg(F.try_divide(F.sum("taken"), F.sum("size")).alias("share")).where("share > 0")
    chance = F.pmod(F.xxhash64("key", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    copies = share.select("key", F.floor(F.col("share") + chance).cast("int").alias("copies")).where("copies > 0")
    keyed = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    return keyed.join(copies, "key").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, and whether decoding them gives the text again. A null text counts as empty."""
    small_batches(spark)
    ranks = bpe.read_ranks(tokenizer_file(RANK_FILE))
    encoded = docs.select("doc_id", "source", "text", bpe.encode(spark, F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id", "source", "ids", F.size("ids").alias("n_tokens"),
        (bpe.decode(spark, F.col("ids"), ranks) == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"),
    )


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each result is written to the checkpoint folder for the next stage."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, data_dir).checkpoint()
    return STAGES[-1][1](spark, docs, data_dir)
