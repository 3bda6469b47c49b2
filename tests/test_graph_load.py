"""The graph loaded batch by batch against the graph built at once."""

import pytest
from pyspark.sql import functions as F

from caregraph.operators.compare import same_rows
from caregraph.plans import cleaning
from caregraph.plans.graph import build_graph
from caregraph.sources import schemas
from caregraph.sources.tables import read_table
from caregraph.streaming.graph_load import LANDING, GraphStore, start_graph_load


def named(g):
    """Tables of a graph whose orders point to drug names, as medication ids may differ."""
    names = g.nodes["Medication"].select(F.col("id").alias("dst"), "drugName")
    orders = g.edges["HAS_PRESCRIPTION"].join(names, "dst").withColumn("edge_id", F.substring_index("edge_id", ":", -1)).drop("dst")
    return {**g.nodes, **g.edges, "Medication": g.nodes["Medication"].select("drugName"), "HAS_PRESCRIPTION": orders}


def assert_same(store, raw):
    want = named(build_graph({t: cleaning.RECIPES[t](df) for t, df in raw.items()}))
    got = named(store.graph())
    assert {t for t in want if not same_rows(got[t].select(*want[t].columns), want[t])} == set()


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    """A few people of the odd tables, with rows of their stays, a lab result sent for two stays and a wrong repeat."""
    found = {t: read_table(spark, f"{data_dir}/odd", t).select(*schemas.CLINICAL[t].names) for t in schemas.CLINICAL}
    some = found["admissions"].filter("hadm_id % 40 = 0 OR hadm_id IS NULL").select("hadm_id").distinct()
    for t in LANDING[1:]:
        found[t] = found[t].join(some, found[t]["hadm_id"].eqNullSafe(some["hadm_id"]), "left_semi")
    labs = found["labevents"]
    twice = labs.filter("labevent_id % 5 = 0").withColumns({"hadm_id": F.lit(some.first()[0]), "_row": F.col("_row") - F.lit(10**6)})
    found["labevents"] = labs.unionByName(twice)
    return {t: df.persist() for t, df in found.items()}


def land(raw, folder, part, of):
    """Write one of several shares of the rows, dealt out by a hash, so that first rows may come last."""
    for t in LANDING:
        raw[t].filter(F.pmod(F.xxhash64("_row", F.lit(t)), F.lit(of)) == part).coalesce(1).write.mode("append").parquet(f"{folder}/{t}")


def test_any_order_gives_the_whole_graph(spark, raw, tmp_path):
    store = GraphStore(spark, str(tmp_path / "store"), raw["d_icd_diagnoses"], raw["d_labitems"], parts=3)
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    land(raw, landing, 2, 3)
    land(raw, landing, 0, 3)
    start_graph_load(store, landing, checkpoint).awaitTermination()
    version = store.tables.current()[0]
    assert version >= 2
    seen = {r.name: r["count"] for r in store.counts().collect()}
    assert seen["HAS_LAB_RESULT"] > 0 and len(seen) == 11
    start_graph_load(store, landing, checkpoint).awaitTermination()
    assert store.tables.current()[0] == version, "a restart without new files changes nothing"
    land(raw, landing, 1, 3)
    start_graph_load(store, landing, checkpoint).awaitTermination()
    assert_same(store, raw)
    store.add({t: raw[t].filter(F.col("_row") % 2 == 0) for t in LANDING})
    assert_same(store, raw)


def test_edges_wait_for_their_ends(spark, tmp_path):
    """Made-up rows: a lab result, then its stay, then the person."""
    def row(table, **values):
        return spark.createDataFrame([tuple(values.get(c) for c in schemas.CLINICAL[table].names)], schemas.CLINICAL[table])

    store = GraphStore(spark, str(tmp_path), row("d_icd_diagnoses", icd_code="4280", icd_version=9, long_title="t", _row=0),
                       row("d_labitems", itemid=5, label="Na", _row=0), parts=2)

    def counts():
        return {r.name: r["count"] for r in store.counts().collect() if r["count"]}

    store.add({"labevents": row("labevents", labevent_id=1, hadm_id=7, itemid=5, _row=3)})
    assert counts() == {"LabTest": 1}
    store.add({"admissions": row("admissions", subject_id=1, hadm_id=7, race="late", _row=9)})
    assert counts() == {"LabTest": 1, "Admission": 1, "HAS_LAB_RESULT": 1}
    store.add({"patients": row("patients", subject_id=1, _row=4)})
    assert counts() == {"LabTest": 1, "Admission": 1, "HAS_LAB_RESULT": 1, "Patient": 1, "HAD_ADMISSION": 1}
    store.add({"admissions": row("admissions", subject_id=2, hadm_id=7, race="first", _row=1)})
    assert store.graph().nodes["Admission"].first().race == "first" and "HAD_ADMISSION" not in counts()
