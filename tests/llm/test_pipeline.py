"""The stages of the corpus pipeline on made-up documents with nulls, long texts, repeated rows and extra columns."""

import pytest

import corpus_pipeline as pipeline

WORDS = "the cat sat on a mat and saw that some old dogs were in our green garden near two tall trees by this quiet river".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 40, 2)] + [(None, None, None)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def docs(spark):
    def text(i):
        return " ".join(WORDS[(i * 7 + j * (i % 4 + 1)) % len(WORDS)] + ("s" if (i + j) % 3 == 0 else "") for j in range(40))

    rows = [(i, text(i), "en", f"s{i % 3}", 0, "x") for i in range(40)]
    rows += [rows[5], (100, text(5), "en", "s0", 0, "x")]  # a repeated row and a copy
    rows += [(101, None, None, None, None, None), (102, "", "en", "s1", 0, "x"), (103, "?! 12", None, "s1", 5, "x"), (104, "x " * 30_000, "en", "s2", 60_000, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, found string")


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_each_stage_takes_odd_and_empty_tables(spark, docs, folder, stage):
    for given in (docs, docs.limit(0)):
        result = stage(spark, given, folder)
        rows = result.collect()
        assert bool(rows) == (given is docs)
        if stage is not pipeline.token_ids:
            assert result.columns == docs.columns


def test_stages_leave_out_what_they_reject_and_keep_the_rest(spark, docs, folder):
    def kept(stage):
        return sorted(r.doc_id for r in stage(spark, docs, folder).collect())

    assert not {101, 102, 103} & set(kept(pipeline.known_language)) and set(range(40)) <= set(kept(pipeline.known_language))
    assert not {101, 102, 103, 104} & set(kept(pipeline.good_quality)) and set(range(40)) <= set(kept(pipeline.good_quality))
    single = kept(pipeline.without_near_duplicates)
    assert 100 not in single and 5 in single and {101, 102, 103, 104} <= set(single)
    tokens = pipeline.token_ids(spark, docs, folder).collect()
    assert len(tokens) == docs.count() and all(r.decodes for r in tokens)
