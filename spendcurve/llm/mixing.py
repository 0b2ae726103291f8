"""A training mix that takes words from sources in target proportions.

Each source's documents are laid end to end and packed into blocks of a fixed
number of words. The mix is a list of slots, each filled by one block. Slots
belong to output shards. How many slots of a shard a source gets is a multinomial
draw, made without replacement from the source's quota, so that the whole mix
meets the targets exactly and takes no block more often than asked. A source's
draws run through its blocks in a pseudo-random order, and start over in
another order when all blocks are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcurve.llm.rows import running_totals
from spendcurve.session import require_checkpoint_dir

WORD_BREAKS = r"[\x20\x09-\x0D]+"
SHUFFLE_ROUNDS = 16
TICKET_BLOCK = 64  # also the most sources that share one


def word_count(text: Column) -> Column:
    """Number of words between spaces, tabs and line ends; none in a null text."""
    words = F.size(F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), WORD_BREAKS))
    return F.when(F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]"), words).otherwise(0).cast("long")


def permuted(index: Column, n: Column, *seed: Column) -> Column:
    """Where a pseudo-random permutation of 0 .. n-1 puts ``index``: a swap-or-not shuffle.

    In each round an index has a partner, and a hash that both share decides
    whether they swap, so every round is a permutation for any n.
    """

    def swap(at: Column, round_: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(round_, *seed), n) - at, n)
        swaps = F.xxhash64(F.greatest(at, partner), round_, *seed).bitwiseAND(F.lit(1)) == 1
        return F.when(swaps, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap)


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], amount: float, most_repeats: float
) -> DataFrame:
    """Add each source's target to (source, source_size), one row per source.

    Sources in code point order, null last, get ``weights`` in turn and share
    ``amount`` times all words by weight. A target stops at ``most_repeats``
    times its source's size, and the others share the excess by weight. With
    sources in the order in which they reach that limit, the words left for
    each unit of weight rise until the first source below its limit, so their
    maximum is what each open unit of weight gets.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), "source_no")
    whole = Window.partitionBy()
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("source_no") % len(weights) + 1)
    full_before = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumns({"_weight": weight, "_limit": F.col("source_size") * F.lit(float(most_repeats))})
        .withColumn("_share", (F.sum("source_size").over(whole) * F.lit(amount) - full_before) / weight_left)
        .withColumn("target", F.least("_limit", F.max("_share").over(whole) * F.col("_weight")))
        .drop("_weight", "_limit", "_share")
    )


def drawn_blocks(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """The slots of the mix: mix_shard, mix_slot, source_no and the block that fills it.

    Each source has a range of tickets, and each slot draws one. Ranges are cut
    at multiples of TICKET_BLOCK, so that a join on the block finds the few
    ranges that a ticket may be in. Only the number of tickets passes through the driver.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    quotas = targets.where("source_size > 0").select(
        "source_no", blocks.alias("blocks"), F.rint(F.col("target") / F.col("source_size") * blocks).cast("long").alias("quota")
    )
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)  # one row for each source
    ranges = quotas.where("quota > 0").withColumn("first", F.coalesce(F.sum("quota").over(before), F.lit(0))).checkpoint()
    n = ranges.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()[0]

    last = F.col("first") + F.col("quota") - 1
    pieces = ranges.withColumn("ticket_block", F.explode(F.sequence(
        F.floor(F.col("first") / TICKET_BLOCK), F.floor(last / TICKET_BLOCK)
    )))
    tickets = targets.sparkSession.range(n).withColumn("ticket", permuted(F.col("id"), F.lit(n), F.lit(seed)))
    draw = F.col("ticket") - F.col("first")
    block = permuted(draw % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"), F.floor(draw / F.col("blocks")))
    return (
        tickets.withColumn("ticket_block", F.floor(F.col("ticket") / TICKET_BLOCK))
        .join(pieces, "ticket_block")
        .where((F.col("ticket") >= F.col("first")) & (draw < F.col("quota")))
        .select(
            F.floor(F.col("id") / shard_slots).alias("mix_shard"),
            (F.col("id") % shard_slots).alias("mix_slot"),
            # Never null, so that a join needs no filter, which would compute these columns again.
            F.coalesce("source_no", F.lit(0)).alias("source_no"),
            F.coalesce(block, F.lit(0)).alias("block"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    amount: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 64,
    shard_slots: int = 65536,
    seed: int = 1,
) -> DataFrame:
    """Mix documents (doc_id, text, source) to target weights, block by block.

    Returns a row for each part of a document in a block and each slot that
    takes the block: doc_id, row_no (tells apart rows with one doc_id), source,
    size (words), source_size, target, first_word and n_words of the part,
    mix_shard and mix_slot. Parts that the mix leaves out have a null slot, so
    every document is in the result; a null text or one without words has one
    part of no words. A null source is a source of its own. An empty table
    gives an empty result. Other columns are ignored. Every run gives the same mix.
    """
    require_checkpoint_dir(docs.sparkSession)
    counted = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("_text")
    ).checkpoint()
    targets = source_targets(
        counted.groupBy("source").agg(F.sum("size").alias("source_size")), weights, amount, most_repeats
    ).checkpoint()
    placed = running_totals(
        counted.alias("c")
        .join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
        .select("c.*", "source_no", "source_size", "target"),
        "source_no", ["doc_id", "_text", "size"],
        {"_first": F.col("size"), "row_no": F.lit(1).cast("long")},
    )
    end, block_first = F.col("_first") + F.col("size"), F.col("block") * block_words
    parts = placed.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("_first") / block_words),
        F.floor((F.greatest(end - 1, F.col("_first"))) / block_words),
    ))).withColumn("first_word", F.greatest(block_first - F.col("_first"), F.lit(0)))
    return parts.join(drawn_blocks(targets, block_words, shard_slots, seed), ["source_no", "block"], "left").select(
        "doc_id", "row_no", "source", "size", "source_size", "target", "first_word",
        (F.least(end, block_first + block_words) - F.col("_first") - F.col("first_word")).alias("n_words"),
        "mix_shard", "mix_slot",
    )


def words_taken(mixed: DataFrame) -> DataFrame:
    """For each document of a mix, doc_id, size, source_size, target and taken: its words in the mix, repeats counted."""
    return (
        mixed.groupBy("doc_id", "row_no", "source", "size", "source_size", "target")
        .agg(F.sum(F.when(F.col("mix_slot").isNotNull(), F.col("n_words")).otherwise(0)).alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )
