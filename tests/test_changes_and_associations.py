"""Hand-made cases of cleaning changes, associations, timelines and lab trends."""

import datetime as dt

from pyspark.sql import functions as F

from caregraph import jobs
from caregraph.plans import associations, changes, cleaning, timeline
from caregraph.sources import schemas
from test_graph import small_graph


def test_changes_turn_raw_tables_into_cleaned_ones(spark, data_dir):
    raw = jobs.raw_tables(spark, data_dir + "/odd")
    found = {}
    for r in changes.cleaning_changes(raw).collect():
        found.setdefault((r.table, r.row), []).append(r)
    assert {r.transformation_id for rows in found.values() for r in rows} == {None, *(f"t_{i:03d}" for i in range(1, 11) if i != 8)}
    for table, rows in raw.items():
        columns = [c for c in schemas.CLINICAL[table].names if c != "_row"]
        text = [F.col(c).cast("string").alias(c) for c in columns]
        applied = {}
        for r in rows.select("_row", *text).collect():
            edits = {e.column: e for e in found.get((table, r._row), [])}
            if None not in edits:
                assert all(edits[c].before == r[c] for c in edits)
                applied[r._row] = tuple(edits[c].after if c in edits else r[c] for c in columns)
        assert applied == {r._row: tuple(r)[1:] for r in cleaning.RECIPES[table](rows).select("_row", *text).collect()}


def test_kinds_of_change(spark):
    before = spark.createDataFrame([(1, "a ", float("nan")), (2, None, 1.0), (3, "x", 2.0), (4, None, None)], "_row long, t string, v double")
    after = spark.createDataFrame([(1, "a", None, 0), (2, None, 1.0, 0), (4, "", None, 0)], "_row long, t string, v double, added int")
    assert sorted(map(tuple, changes.table_changes(before, after).collect()), key=str) == sorted(
        [(1, "t", "changed", "a ", "a"), (1, "v", "changed", "NaN", None), (3, None, "dropped", None, None), (4, "t", "changed", None, "")], key=str)


def test_conditions_of_a_patient_pair_once(spark):
    g = small_graph(spark)
    assert [tuple(r) for r in associations.comorbid_conditions(g).collect()] == [("Heart failure", "Other", 1, 1, 2, 1.0)]


def test_drugs_and_conditions_count_stays(spark):
    g = small_graph(spark)
    g.edges["HAS_PRESCRIPTION"] = g.edges["HAS_PRESCRIPTION"].unionByName(
        spark.createDataFrame([("r3", "a_2", "med_0"), ("r4", "a_2", "med_1"), ("r5", "a_2", "med_2")], "edge_id string, src string, dst string"))
    g.nodes["Medication"] = g.nodes["Medication"].unionByName(spark.createDataFrame([("med_1", "*NF* x"), ("med_2", "aspirin 81")], "id string, drugName string"))
    assert sorted(map(tuple, associations.drug_condition_associations(g).collect())) == [
        ("Heart failure", "Aspirin 81", 1, 1, 2, 1.0, 1.0), ("Heart failure", "aspirin 81", 1, 1, 1, 1.0, 2.0),
        ("Other", "Aspirin 81", 2, 2, 2, 1.0, 1.0), ("Other", "aspirin 81", 1, 2, 1, 0.5, 1.0)]


def test_long_lists_are_paired_in_blocks(spark):
    sets = spark.createDataFrame([(1, [f"{i:02d}" for i in range(23)]), (2, ["05", "07"]), (3, []), (4, None)], "o int, s array<string>")
    pairs = {(r.a, r.b): r.n for r in associations.pair_counts(sets, "o", "s", "s", ordered=True, block=5).collect()}
    assert len(pairs) == 23 * 22 // 2 and pairs["05", "07"] == 2 and sum(pairs.values()) == len(pairs) + 1
    assert associations.pair_counts(sets, "o", "s", "s", block=4).count() == 23 * 23


def timed_graph(spark):
    """Two stays of one patient and one of an unknown person, with ties and missing times."""
    g, noon = small_graph(spark), dt.datetime(2150, 1, 1, 12)
    later = noon + dt.timedelta(hours=1)
    g.nodes["Admission"] = spark.createDataFrame([("a_1", 1, noon, noon, "URGENT"), ("a_2", 2, noon, None, "EW"), ("a_3", 3, noon, None, "EW")],
                                                 "id string, hadmId long, admitTime timestamp_ntz, dischargeTime timestamp_ntz, admissionType string")
    g.edges["HAD_ADMISSION"] = spark.createDataFrame([("h1", "p_1", "a_1"), ("h2", "p_1", "a_2")], "edge_id string, src string, dst string")
    lab = "edge_id string, src string, dst string, value double, outlier boolean, chartTime timestamp_ntz, valueuom string, refRangeLower double, refRangeUpper double"
    g.edges["HAS_LAB_RESULT"] = spark.createDataFrame(
        [("l2", "a_2", "lt_1", 9.0, True, noon, "g", None, None), ("l1", "a_1", "lt_1", None, False, noon, None, 1.0, 2.0), ("l0", "a_1", "lt_1", 1.0, False, later, "mg", None, None),
         ("l3", "a_3", "lt_1", 1.0, True, noon, "g", None, None)], lab)
    g.edges["HAS_PRESCRIPTION"] = spark.createDataFrame([("r1", "a_1", "med_0", None, noon), ("r2", "a_1", "med_0", later, noon)],
                                                        "edge_id string, src string, dst string, startTime timestamp_ntz, stopTime timestamp_ntz")
    return g


def test_timeline_order(spark):
    rows = timeline.patient_timeline(timed_graph(spark)).orderBy("event_no").collect()
    assert [(r.event_no, r.edge_id) for r in rows] == list(enumerate(["h1", "h2", "x1", "x2", "x3", "x4", "l2", "r2", "r1"], start=1))
    assert rows[6].value == 9.0 and rows[7].end_time < rows[7].start_time and rows[8].start_time is None and {r.subject_id for r in rows} == {1}


def test_lab_trend_runs_over_stays(spark):
    rows = timeline.lab_trend(timed_graph(spark)).orderBy("result_no").collect()
    assert [(r.result_no, r.edge_id, r.hadm_id, r.value, r.unit) for r in rows] == [(1, "l1", 1, None, None), (2, "l2", 2, 9.0, "g"), (3, "l0", 1, 1.0, "mg")]
