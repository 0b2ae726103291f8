"""Address filters, on made-up addresses."""

from collections import Counter
from itertools import combinations

import pytest

from spendcurve.llm import url_rules
from spendcurve.llm.queries import URL_RULES, page_verdicts
from spendcurve.llm.url_rules import ALLOW, BLOCK, Rule

NO_RULES = "parts array<string>, verdict string, confidence double, support double, filed string"


def test_the_longest_given_rule_that_fits_decides(spark):
    cases = [
        ("http://Example.NET/en/1", "example.net", "/en/1", "example.net/en/", ALLOW),
        ("http://a.example.net/de/1?x=/en/#y", "a.example.net", "/de/1", "net/", BLOCK),
        ("x://notexample.com/de/", "notexample.com", "/de/", None, ALLOW),
        ("https://www.example.com/de/7.html", "www.example.com", "/de/7.html", "example.com/de/", BLOCK),
        ("http://b.org/fr/://c.net/", "b.org", "/fr/://c.net/", "org/fr/", ALLOW),
        ("http://example.net", "example.net", "", None, ALLOW), ("http://Ä.net?/x", "Ä.net", "", None, ALLOW),
        ("no address", "", "", None, ALLOW), (None, "", "", None, ALLOW), ("", "", "", None, ALLOW),
        ("a\nb://net/\n" + "é" * 50_000, "net", "/\n" + "é" * 50_000, "net/", BLOCK),
    ]
    cases += cases[:1]
    pages = spark.createDataFrame([(i, case[0], "x") for i, case in enumerate(cases)], "page_id int, url string, verdict string")
    found = url_rules.judge(pages, URL_RULES, spark.createDataFrame([], NO_RULES)).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [case[1:] for case in cases]
    assert url_rules.judge(pages.limit(0), URL_RULES, spark.createDataFrame([], NO_RULES)).count() == 0


@pytest.fixture(scope="module")
def labelled():
    """Made-up addresses: casino pages of shop hosts were blocked, most others were not."""
    rows = [(f"http://{host}.test/{word}/{i}?ref={i}", host == "shop" and word == "casino" or i % 10 == 0)
            for i in range(60) for host in ("shop", "news") for word in ("casino", "garden")]
    return rows + [("http://shop.test/casino/9", None), (None, False)]


def test_learned_rules_are_all_frequent_and_confident_combinations(spark, labelled):
    rules = url_rules.learn_rules(spark.createDataFrame(labelled, "url string, blocked boolean"), least_pages=25, least_confidence=0.7)
    counts, pages = Counter(), [(url, blocked) for url, blocked in labelled if blocked is not None]
    for url, blocked in pages:
        _, _, host, word, _ = (url or "////").split("/")
        own = [f"host {host[:4]}", "host test", f"path {word}", "query ref"] if url else []
        for size in range(1, 5):
            for chosen in combinations(sorted(own), size):
                counts[chosen, BLOCK if blocked else ALLOW] += 1
    expected = {}
    for (chosen, verdict), n in counts.items():
        share = n / sum(counts[chosen, other] for other in (ALLOW, BLOCK))
        if n >= 25 and share >= 0.7:
            expected[chosen, verdict] = pytest.approx((share, n / len(pages)))
    assert expected and {(tuple(r.parts), r.verdict): (r.confidence, r.support) for r in rules.collect()} == expected


def test_the_most_confident_learned_rule_decides_where_no_given_one_fits(spark, labelled):
    rules = url_rules.learn_rules(spark.createDataFrame(labelled, "url string, blocked boolean"))
    pages = spark.createDataFrame([
        (1, "http://shop.test/casino/new"), (2, "http://news.test/casino/"), (3, "http://shop.test/casino/good/"), (4, "http://other/"), (5, None),
    ], "page_id int, url string")
    found = {r.page_id: r for r in url_rules.judge(pages, [Rule("test", "/casino/good", ALLOW)], rules).collect()}
    assert [found[i].verdict for i in range(1, 6)] == [BLOCK, ALLOW, ALLOW, ALLOW, ALLOW]
    assert found[1].confidence == 1 and "path casino" in found[1].learned_rule and found[3].rule == "test/casino/good"


def test_a_long_address_that_repeats_does_not_make_rules_of_all_its_parts(spark):
    long_url = "http://h/" + "/".join(f"part{i}" for i in range(2000))
    rules = url_rules.learn_rules(spark.createDataFrame([(long_url, True)] * 30 + [("http://g/", False)] * 30, "url string, blocked boolean"))
    parts = [r.parts for r in rules.where("verdict = 'block' AND confidence = 1 AND support = 0.5").collect()]
    assert sorted(parts) == sorted([["host h"], *([f"path part{i}"] for i in range(2000))])
    assert rules.where("verdict = 'block'").count() == 2001


def test_rules_are_learned_from_every_frequent_part_of_a_long_address(spark):
    # Made-up addresses: the parts also occur alone, each in another number of pages.
    long_url = "http://h/" + "/".join(f"part{i}" for i in range(12))
    rows = [(long_url, True)] * 30 + [(f"http://g/part{i}", True) for i in range(12) for _ in range(i)]
    rules = url_rules.learn_rules(spark.createDataFrame(rows + [("http://g/", False)] * 99, "url string, blocked boolean"))
    pages = spark.createDataFrame([(i, f"http://new/part{i}") for i in range(13)], "page_id int, url string")
    assert {r.page_id: r.verdict for r in url_rules.judge(pages, [], rules).collect()} == {i: BLOCK if i < 12 else ALLOW for i in range(13)}


def test_no_labels_give_no_rules(spark):
    assert url_rules.learn_rules(spark.createDataFrame([("http://a/", None)], "url string, blocked boolean")).count() == 0


def test_pages_take_the_labels_of_their_documents(spark, tmp_path):
    pages = [(i, f"http://{'bad' if i % 2 else 'good'}.com/en/{i + 500}{['', '/', '.html', '?a=1'][i % 4]}") for i in range(80)]
    labels = [(i + 500, 1, i % 2) for i in range(60)] + [(7, None, None)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert {r.page_id: r.verdict for r in page_verdicts(spark, str(tmp_path)).collect()} == {i: BLOCK if i % 2 else ALLOW for i, _ in pages}
