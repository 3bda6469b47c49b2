"""The corpus pipeline on small made-up tables with missing and repeated ids."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng, folder = random.Random(6), str(tmp_path_factory.mktemp("tables"))
    good = "river stone walks under morning light with seven quiet birds near old harbour walls".split()
    texts = [" ".join(rng.choice(good) + str(rng.randint(1, 300)) for _ in range(60)) + "." for _ in range(80)]
    texts[70:] = ["click here buy now !!! " * 12 + str(i) for i in range(10)]
    quote = " ".join(f"asked{i}" for i in range(15))
    texts[3] += " " + quote
    rows = [(None if i % 3 == 1 else i // 2, t, "en", ["a", "b", None][i % 3], len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[4], rows[5]], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(folder + "/documents.parquet")
    labels = [(i // 2, int(i < 70), 0) for i in range(0, 80, 2) if i % 3 != 1]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(folder + "/labels.parquet")
    spark.createDataFrame([("q1", quote)], "item_id string, text string").write.parquet(folder + "/benchmark.parquet")
    return folder


def test_no_stage_adds_rows(spark, tables):
    docs = spark.read.parquet(tables + "/documents.parquet")
    given = Counter(r.text for r in docs.collect())
    out = corpus_pipeline.run(spark, tables)
    assert out.columns == [*docs.columns, "taken"]
    left = Counter(r.text for r in out.collect())
    assert 0 < sum(left.values()) <= sum(given.values()) and left <= given
    assert not any("asked" in t for t in left)


def test_mix_keeps_each_row_once(spark, tables):
    docs = spark.read.parquet(tables + "/documents.parquet").withColumn("taken", F.lit("clash"))
    mixed = corpus_pipeline.mixed_to_targets(spark, docs, tables)
    assert mixed.columns == docs.columns
    assert Counter(r.text for r in mixed.collect()) <= Counter(r.text for r in docs.collect())
