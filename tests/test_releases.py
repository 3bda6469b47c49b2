"""Published runs, graph releases, closures that only append, and searches for short terms."""

import glob

from pyspark.sql import functions as F

from caregraph import jobs
from caregraph.operators import closure
from caregraph.operators.search import contains_join
from caregraph.plans import graph_store, releases
from caregraph.sources.storage import current_run, publish_run, run_dir
from test_graph import small_graph


def test_readers_see_the_last_published_run(spark, sf0001):
    assert current_run(spark, "never_ran") is None
    jobs.etl_run(spark, sf0001)
    first = current_run(spark, "etl_run")
    unfinished = run_dir(spark, "etl_run")
    assert current_run(spark, "etl_run") == first != unfinished
    jobs.etl_run(spark, sf0001)
    second = current_run(spark, "etl_run")
    assert second != first
    tables = [spark.read.parquet(f"{folder}/cleaned/patients").count() for folder in (first, second)]
    assert tables[0] == tables[1] > 0 and spark.read.parquet(second + "/lineage").count() == 10
    assert publish_run(spark, "etl_run", first) == current_run(spark, "etl_run")


def test_changes_between_graphs(spark):
    old, new = small_graph(spark), small_graph(spark)
    new.nodes["Patient"] = old.nodes["Patient"].filter("subjectId = 1").withColumn("gender", F.lit(None).cast("string")).unionByName(
        spark.createDataFrame([("p_3", 3, "M", 1, 2100)], old.nodes["Patient"].schema))
    new.nodes["Medication"] = spark.createDataFrame([("med_0", "A first"), ("med_1", "Aspirin 81")], "id string, drugName string")
    new.edges["HAS_PRESCRIPTION"] = spark.createDataFrame([("t:a_1:med_1:7", "a_1", "med_1"), ("t:a_2:med_0:8", "a_2", "med_0")], "edge_id string, src string, dst string")
    old.edges["HAS_PRESCRIPTION"] = spark.createDataFrame([("t:a_1:med_0:7", "a_1", "med_0"), ("t:a_2:med_0:8", "a_2", "med_0")], "edge_id string, src string, dst string")
    found = releases.element_changes(old, new)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [("HAS_PRESCRIPTION", "8", "changed"), ("Medication", "A first", "added"),
                                                             ("Patient", "p_1", "changed"), ("Patient", "p_2", "removed"), ("Patient", "p_3", "added")]
    counts = {r.name: tuple(r)[2:] for r in releases.change_counts(old, new, found).collect()}
    assert counts["Patient"] == (1, 1, 1, 0) and counts["HAS_PRESCRIPTION"] == (0, 0, 1, 1) and len(counts) == 11


def test_release_replaces_the_graph_in_one_step(spark, sf0001):
    raw = jobs.raw_tables(spark, sf0001)
    some = {**raw, "patients": raw["patients"].filter("subject_id % 2 = 0")}
    jobs.release_graph(spark, some)
    before = graph_store.read_graph(spark, current_run(spark, "graph_release"))
    people = before.nodes["Patient"].count()
    report = {r.name: r for r in jobs.release_graph(spark, raw).collect()}
    after = graph_store.read_graph(spark, current_run(spark, "graph_release"))
    assert before.nodes["Patient"].count() == people and after.nodes["Patient"].count() == people + report["Patient"].added
    assert report["Patient"].unchanged == people and report["HAD_ADMISSION"].added > 0 and report["HAS_LAB_RESULT"].unchanged > 0


def test_no_round_writes_an_old_node_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(closure, "run_dir", lambda *_: str(tmp_path / "closure"))
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("x", "a"), ("a", "d")], "src string, dst string")
    seeds = spark.createDataFrame([("a", 0)], "node string, depth int")
    depths = {r.node: r.depth for r in closure.shortest_depths(edges, seeds).collect()}
    assert depths == {"a": 0, "b": 1, "d": 1, "c": 2}
    written = [r.node for f in glob.glob(str(tmp_path / "closure/round=*")) for r in spark.read.parquet(f).collect()]
    assert sorted(written) == ["a", "b", "c", "d"]
    monkeypatch.setattr(closure, "run_dir", lambda *_: str(tmp_path / "again"))
    assert {r.node: r.depth for r in closure.shortest_depths(edges, seeds, seeds_visited=False).collect()} == {"a": 3, "b": 1, "d": 1, "c": 2}


def test_short_terms_use_an_index(spark):
    terms = spark.createDataFrame([(i, t) for i, t in enumerate(["", "a", "AB", "abc", None, "%", "zz"])], "n int, term string")
    titles = spark.createDataFrame([("Abba",), ("cab abc",), ("",), (None,), ("100%",)], "title string")
    found = contains_join(terms, "term", titles, "title")
    want = {(i, t) for i, x in enumerate(["", "a", "ab", "abc", None, "%", "zz"]) for t in ["Abba", "cab abc", "", "100%"] if x is not None and x in t.lower()}
    assert {(r.n, r.title) for r in found.collect()} == want and found.count() == len(want)
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
