"""Filters for page addresses: given rules by host and path, and rules learned from labelled pages.

Learned rules are associations between parts of an address and whether labelled
pages with them were blocked. FP-growth finds the combinations that occur often
enough. Each rule is filed under its rarest part, so an address meets only rules
that it has a chance to match.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcurve.session import require_checkpoint_dir

LEAST_SUPPORT, LEAST_PAGES, LEAST_CONFIDENCE = 0.002, 20, 0.6
# Parts that always occur together are combined with each other in rules if they are no more than this.
COMBINED_PARTS = 4
ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, if the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def address(url: Column) -> Column:
    """A struct of host (A-Z lower-cased) and path; both are empty if the url is null or has no ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.struct(F.translate(part(1), ascii_uppercase, ascii_lowercase).alias("host"), part(2).alias("path"))


def given_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """A struct of rule (host and path in one) and verdict of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def parts(url: Column) -> Column:
    """The distinct parts of an address: names in its host, words of its path and names of its query's parameters."""
    def named(kind: str, words: Column) -> Column:
        return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.concat(F.lit(f"{kind} "), word))

    where = address(url)
    return F.array_distinct(F.concat(
        named("host", F.split(where["host"], r"\.")),
        named("path", F.split(F.lower(where["path"]), r"[/.]")),
        named("query", F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)="), F.lit(1))),
    ))


def learn_rules(
    labelled: DataFrame, least_support: float = LEAST_SUPPORT, least_pages: int = LEAST_PAGES, least_confidence: float = LEAST_CONFIDENCE
) -> DataFrame:
    """Learn rules from pages (url, blocked): parts, verdict, confidence, support and filed (the rarest part).

    A rule's parts occur together in at least ``least_pages`` pages and a share
    of ``least_support`` of them, and at least ``least_confidence`` of these have its
    verdict. All rows count, repeated ones too, except those without a label.
    All frequent parts count. If more than COMBINED_PARTS of them occur in just the same
    pages, as those of a long address that repeats do, rules with several of them would
    say what rules with one say; so there is a rule for each, but none for their combinations.
    """
    require_checkpoint_dir(labelled.sparkSession)
    pages = labelled.where("blocked IS NOT NULL").select(parts(F.col("url")).alias("parts"), F.col("blocked").cast("double").alias("blocked"))
    pages = pages.checkpoint().withColumn("row", F.monotonically_increasing_id())  # the same in each run, as the rows stay as written
    total = pages.count()
    if not total:
        return labelled.sparkSession.createDataFrame([], "parts array<string>, verdict string, confidence double, support double, filed string")
    least = max(least_pages, least_support * total)

    single = pages.select("row", "blocked", F.explode_outer("parts").alias("part"))
    same_pages = [F.bit_xor(F.xxhash64("row", F.lit(seed))).alias(f"pages_{seed}") for seed in (1, 2)]
    frequent = single.where("part IS NOT NULL").groupBy("part").agg(F.count("*").alias("n"), *same_pages).where(F.col("n") >= least)
    together = F.sort_array(F.collect_list(F.struct("n", "part")))
    groups = frequent.groupBy("n", "pages_1", "pages_2").agg(together.alias("together")).select(F.explode(
        F.when(F.size("together") > COMBINED_PARTS, F.array("together")).otherwise(F.transform("together", lambda part: F.array(part)))
    ).alias("choices")).select(F.col("choices")[0]["part"].alias("part"), "choices").checkpoint()

    # One part stands for its group, as it occurs in the same pages.
    known = F.collect_list(F.when(F.col("choices").isNotNull(), F.col("part")))
    items = single.join(groups, "part", "left").groupBy("row").agg(
        F.concat(known, F.array(F.when(F.first("blocked") > 0, BLOCK).otherwise(ALLOW))).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, least / total), minConfidence=least_confidence).fit(items)
    verdict = F.element_at("consequent", 1)
    rules = model.associationRules.where(verdict.isin(ALLOW, BLOCK)).select("antecedent", verdict.alias("verdict"), "confidence", "support")

    none_chosen = F.array(F.array()).cast("array<array<struct<n:bigint,part:string>>>")
    chosen = F.aggregate(F.collect_list("choices"), none_chosen, lambda found, choices: F.flatten(
        F.transform(found, lambda parts: F.transform(choices, lambda part: F.array_append(parts, part)))
    ))
    spelled_out = rules.select("antecedent").distinct().select("antecedent", F.explode("antecedent").alias("part")).join(groups, "part").groupBy(
        "antecedent"
    ).agg(chosen.alias("chosen")).select("antecedent", F.explode("chosen").alias("chosen"))
    return rules.join(spelled_out, "antecedent").select(
        F.sort_array("chosen.part").alias("parts"), "verdict", "confidence", "support", F.array_min("chosen")["part"].alias("filed")
    ).checkpoint()


def matched(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The learned rule for each distinct address (url) that matches one: url and learned.

    Of several rules, the most confident one counts, then that with more
    support, then that with more parts.
    """
    known = urls.where("url IS NOT NULL").select("url").distinct().select("url", parts(F.col("url")).alias("own"))
    met = known.select("url", "own", F.explode("own").alias("filed")).join(rules, "filed").where(
        F.size(F.array_except("parts", "own")) == 0
    )
    return met.groupBy("url").agg(F.max(F.struct("confidence", "support", F.size("parts").alias("size"), "parts", "verdict")).alias("learned"))


def judge(pages: DataFrame, given: list[Rule], learned: DataFrame) -> DataFrame:
    """Judge each page (page_id, url): its host, path, rule, verdict, learned_rule and confidence.

    The longest given rule that fits decides; ``rule`` names it. Else the best
    learned rule decides, which ``learned_rule`` and ``confidence`` tell. A page that
    no rule matches is allowed, as is one without an address. Repeated rows are
    judged each, an empty table gives an empty result, and other columns are ignored.
    """
    require_checkpoint_dir(pages.sparkSession)
    parted = pages.select("page_id", "url", address(F.col("url")).alias("at")).select("page_id", "url", "at.*")
    looked_up = parted.withColumn("given", given_rule(F.col("host"), F.col("path"), given))
    found = matched(looked_up.where("given IS NULL"), learned).checkpoint()
    open_url = F.when(F.col("given").isNull(), F.col("url"))
    return looked_up.withColumn("url", open_url).join(found, "url", "left").select(
        "page_id", "host", "path", "given.rule",
        F.coalesce("given.verdict", "learned.verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join("learned.parts", ", ").alias("learned_rule"), "learned.confidence",
    )
