"""Profiles of raw tables against values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from caregraph.plans import profiling
from caregraph.plans.graph import Graph
from caregraph.plans.traverse import Hop, traverse


@pytest.fixture(scope="module")
def labs(spark):
    rows = [(0, 1, 10, 5.0, 1.0, 9.0, "5", "mg", "abnormal"), (1, 2, None, float("nan"), None, 9.0, " ", None, None),
            (2, 3, 10, 1.0, 1.0, None, None, "", None), (3, 4, 11, 2.0, 0.0, 3.0, "2", "mg", "abnormal")]
    return spark.createDataFrame(rows, "_row long, labevent_id long, hadm_id long, valuenum double, ref_range_lower double, "
                                       "ref_range_upper double, value string, valueuom string, flag string")


def test_column_profile(labs):
    got = {r.column: (r.data_type, r.rows, r.nulls, r.null_pct, r.blanks, r.has_issue) for r in profiling.profile_columns("t", labs).collect()}
    assert got["valuenum"] == ("double", 4, 1, 25.0, 0, True)
    assert got["value"] == ("string", 4, 1, 25.0, 1, True)
    assert got["labevent_id"] == ("bigint", 4, 0, 0.0, 0, False)


def test_value_distribution_counts_null_and_breaks_ties_by_text(labs):
    got = [(r["rank"], r.value, r["count"], r.pct) for r in profiling.value_distribution("t", labs, [("valueuom", 2)]).orderBy("rank").collect()]
    assert got == [(1, "mg", 2, 50.0), (2, None, 1, 25.0)]


def test_quartiles_interpolate(spark, labs):
    row = profiling.numeric_summary("valuenum", labs).first()
    assert row[1:] == (3, 1.0, 1.5, 2.0, 3.5, 5.0, pytest.approx(8 / 3))
    assert profiling.numeric_summary("valuenum", labs.limit(0)).first()[1:] == (0, None, None, None, None, None, None)


def test_lab_profile(labs):
    got = {r.measure: r.value for r in profiling.profile_labevents(labs).collect()}
    want = {"rows": 4, "null_hadm_id": 1, "null_valuenum": 1, "null_ref_range_lower": 1, "null_value": 1, "blank_value": 1,
            "both_bounds": 2, "both_bounds_pct": 50.0, "abnormal": 2, "valuenum_count": 3, "valuenum_min": 1.0, "valuenum_max": 5.0}
    assert {k: got[k] for k in want} == want


def test_prescription_profile(spark):
    rows = [(1, "MAIN", "a", "1", "mg", None), (None, "MAIN", "b", " ", "mg", "PO"), (2, "BASE", "b", "2", None, "PO"), (2, None, None, "2", "", "PO")]
    rx = spark.createDataFrame(rows, "hadm_id long, drug_type string, drug string, dose_val_rx string, dose_unit_rx string, route string")
    got = {(r.measure, r["item"]): (r["count"], r.pct) for r in profiling.profile_prescriptions(rx, top=1).collect()}
    assert got[("rows", None)] == (4, 100.0) and got[("null", "hadm_id")] == (1, 25.0) and got[("blank", "dose_val_rx")] == (1, 25.0)
    assert got[("drug_type", "MAIN")] == (2, 50.0) and got[("drug_type", None)] == (1, 25.0)
    assert {k: v for k, v in got.items() if k[0] == "top_drug"} == {("top_drug", "b"): (2, 50.0)}


def test_key_cardinality_and_hierarchy(spark):
    dx = spark.createDataFrame([(1, 1, 1, "a"), (1, 1, 1, "b"), (1, 2, 1, "a")], "subject_id long, hadm_id long, seq_num long, icd_code string")
    codes = [(0, "4280", 9, "x" * 70), (1, "I50", 10, "heart"), (2, "I501", 10, None), (3, "I50", 10, "again")]
    dic = spark.createDataFrame(codes, "_row long, icd_code string, icd_version long, long_title string")
    lab = spark.createDataFrame([(1, None), (2, "x")], "itemid long, label string")
    got = {(r.table, r.measure): r.value for r in profiling.key_cardinality({"diagnoses_icd": dx, "d_icd_diagnoses": dic, "d_labitems": lab}).collect()}
    assert got == {("diagnoses_icd", "distinct_icd_code"): 2, ("diagnoses_icd", "distinct_stays"): 2, ("diagnoses_icd", "duplicate_rank_rows"): 1,
                   ("d_icd_diagnoses", "distinct_icd_code"): 3, ("d_icd_diagnoses", "null_long_title"): 1,
                   ("d_labitems", "distinct_itemid"): 2, ("d_labitems", "null_label"): 1}
    shown = {(r.icd_version, r["rank"]): (r.icd_code, r.parent, r.title) for r in profiling.hierarchy_preview(dic, {10: 2, 9: 1}).collect()}
    assert shown == {(9, 1): ("4280", "428", "x" * 60), (10, 1): ("I50", "I50", "heart"), (10, 2): ("I501", "I50", None)}


def test_head_sample(labs):
    assert [r._row for r in profiling.head_sample(labs, 2).collect()] == [0, 1]


@pytest.fixture(scope="module")
def small_graph(spark):
    g = Graph()
    g.nodes["B"] = spark.createDataFrame([("b1", 1), ("b2", 2)], "id string, n int")
    g.edges["AB"] = spark.createDataFrame([("e1", "a1", "b1", 5), ("e2", "a1", "b2", 7), ("e3", "a2", "b1", 9)], "edge_id string, src string, dst string, w int")
    return g


@pytest.mark.parametrize(("seeds", "hops", "want"), [
    (["a1", "a3"], lambda: [Hop("AB")], {("a1", "e1", "b1"), ("a1", "e2", "b2")}),
    (["a1", "a3"], lambda: [Hop("AB", optional=True, edge_filter=F.col("w") > 5)], {("a1", "e2", "b2"), ("a3", None, None)}),
    (["b1"], lambda: [Hop("AB", direction="in")], {("b1", "e1", "a1"), ("b1", "e3", "a2")}),
    (["b2", "a2"], lambda: [Hop("AB", direction="both")], {("b2", "e2", "a1"), ("a2", "e3", "b1")}),
    (["a1"], lambda: [Hop("AB", node_label="B", node_filter=F.col("n") == 1), Hop("AB", direction="in")],
     {("a1", "e1", "b1", "e1", "a1"), ("a1", "e1", "b1", "e3", "a2")}),
])
def test_paths(spark, small_graph, seeds, hops, want):
    start = spark.createDataFrame([(s,) for s in seeds], "id string")
    got = traverse(small_graph, start, hops()).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
