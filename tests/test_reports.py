"""Reports on graph loading, evidence, lineage and evaluation by hand-made values."""

import datetime as dt

from caregraph.plans import evaluation, evidence, graph_store
from caregraph.sources import schemas
from test_graph import small_graph


def rows_of(spark, table, *rows):
    schema = {**schemas.CLINICAL, **schemas.SERVICE}[table]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def cleaned(spark):
    """Made-up rows of which some name unknown people, stays, items and drugs."""
    labs = spark.createDataFrame([(5, 1, 1), (6, 9, 1), (7, 1, 8), (8, 9, 8)], "_row long, hadm_id long, itemid long")
    for name in ("valuenum", "ref_range_lower", "ref_range_upper"):
        labs = labs.selectExpr("*", f"CAST(NULL AS DOUBLE) AS {name}")
    labs = labs.selectExpr("*", "'' AS flag", "'' AS valueuom", "false AS valuenum_outlier", "CAST(NULL AS TIMESTAMP_NTZ) AS charttime")
    return {
        "admissions": rows_of(spark, "admissions", {"subject_id": 1, "hadm_id": 1, "_row": 1}, {"subject_id": 9, "hadm_id": 2, "_row": 2}),
        "diagnoses_icd": rows_of(spark, "diagnoses_icd", *[{"hadm_id": h, "icd_code": c, "icd_version": 9, "seq_num": s, "_row": r}
                                                          for h, c, s, r in [(1, "A", 3, 1), (1, "A", 1, 2), (1, "A", 3, 4), (2, "B", 1, 3), (7, "B", 1, 5), (1, None, 1, 6)]]),
        "labevents": labs,
        "prescriptions": rows_of(spark, "prescriptions", {"hadm_id": None, "drug": "Aspirin 81", "_row": 1}, {"hadm_id": 2, "drug": "Aspirin 81", "_row": 2}),
    }


def test_edges_without_an_end_are_reported(spark):
    found = graph_store.resolve_endpoints_report(cleaned(spark), small_graph(spark))
    assert {(r.type, r.row, r.missing) for r in found.collect()} == {
        ("HAD_ADMISSION", 2, "src"), ("HAS_DIAGNOSIS", 5, "src"), ("HAS_LAB_RESULT", 6, "src"), ("HAS_LAB_RESULT", 7, "dst"), ("HAS_LAB_RESULT", 8, "both"),
        ("HAS_PRESCRIPTION", 1, "src")}


def test_merged_edges_are_reported(spark):
    found = graph_store.merge_edges_report(cleaned(spark), small_graph(spark)).collect()
    assert [tuple(r) for r in found] == [("HAS_DIAGNOSIS", "a_1", "d_A_9", 3, 4, [1, 3])]


def test_appended_edges_and_counts(spark):
    g = small_graph(spark)
    assert sorted(r.edge_id for r in graph_store.append_edges(g).collect()) == ["l0", "l1", "l2", "l9", "r1", "r2"]
    assert [tuple(r) for r in graph_store.edge_counts(g).collect()] == [
        ("HAS_DIAGNOSIS", 4), ("HAS_LAB_RESULT", 4), ("BELONGS_TO_CATEGORY", 3), ("HAD_ADMISSION", 2), ("HAS_PRESCRIPTION", 2), (None, 15)]


def test_schema_sample_takes_the_smallest_id(spark):
    sample = {(r.name, r.element_id, r.property, r.value) for r in graph_store.graph_schema_sample(small_graph(spark)).collect()}
    assert {s for s in sample if s[0] in ("Patient", "HAS_DIAGNOSIS", "HAD_ADMISSION")} == {
        ("Patient", "p_1", "subjectId", "1"), ("Patient", "p_1", "gender", "F"), ("Patient", "p_1", "anchorAge", "20"), ("Patient", "p_1", "anchorYear", "2100"),
        ("HAS_DIAGNOSIS", "x1", "seqNum", "1")}


def test_repeated_node_rows_are_found(spark):
    raw = {"patients": rows_of(spark, "patients", {"subject_id": 1}, {"subject_id": 1}, {"subject_id": 2}),
           "admissions": rows_of(spark, "admissions", *[{"hadm_id": 1}] * 3), "d_labitems": rows_of(spark, "d_labitems", {"itemid": 1})}
    assert sorted(map(tuple, graph_store.node_key_violations(raw).collect())) == [("Admission", "a_1", 3), ("Patient", "p_1", 2)]


def test_captions(spark):
    g = small_graph(spark)
    g.nodes["Patient"] = spark.createDataFrame([("p_1", 1, "F", 20), ("p_2", 2, None, 80), ("p_3", 3, "M", 0), ("p_4", 4, "", None)],
                                               "id string, subjectId long, gender string, anchorAge long")
    g.nodes["Admission"] = spark.createDataFrame([("a_1", dt.datetime(2150, 2, 3, 4), "URGENT"), ("a_2", None, None)], "id string, admitTime timestamp_ntz, admissionType string")
    g.nodes["LabTest"] = spark.createDataFrame([("lt_1", None, "Chem"), ("lt_2", None, None)], "id string, label string, category string")
    found = {r.id: r.caption for r in evidence.node_captions(g).collect()}
    assert [found[i] for i in ("p_1", "p_2", "p_3", "p_4", "a_1", "a_2", "lt_1", "lt_2", "med_0", "d_C_9", "icd_C_v9")] == [
        "Patient 1 (F, 20y)", "Patient 2 (age 80)", "Patient 3", "Patient 4", "Admission 2150-02-03 (URGENT)", "Admission unknown", "Chem", "lt_2",
        "Aspirin 81", "Other", "Other"]


def test_subgraphs_of_requested_patients(spark):
    g = small_graph(spark)
    asked = rows_of(spark, "requests", *[{"request_id": r, "part_no": p, "kind": k, "subject_id": s} for r, p, k, s in [
        ("r", 1, "patient_summary", 1), ("r", 2, "admission_count", 2), ("r", 3, "patient_diagnoses", 1), ("s", 1, "patient_summary", 77), ("t", 1, "top_categories", 2)]])
    edges = {(r.subject_id, r.edge_id) for r in evidence.induced_subgraph(g, asked).collect()}
    assert edges == {(1, e) for e in ("h1", "x1", "b3", "l9", "r1")} | {(2, e) for e in ("h2", "x2", "x3", "x4", "b1", "b2", "b3", "l0", "l1", "l2", "r2")}
    summary = {r.subject_id: (r.nodes, r.edges, r.labels) for r in evidence.subgraph_summary(g, asked).collect()}
    kinds = ["Admission", "Diagnosis", "ICD_Category", "LabTest", "Medication", "Patient"]
    assert summary == {1: (6, 5, kinds), 2: (10, 11, kinds)}
    merged = {(r.request_id, r.element_id): (r.element, r.first_part, r.parts) for r in evidence.merge_subgraphs(g, asked).collect()}
    assert merged == {("r", "p_1"): ("node", 1, 2), ("r", "a_1"): ("node", 1, 2), ("r", "h1"): ("edge", 1, 2),
                      ("r", "p_2"): ("node", 2, 1), ("r", "a_2"): ("node", 2, 1), ("r", "h2"): ("edge", 2, 1)}


def test_scorecard_and_summary(spark):
    """Made-up cases: a set with one value missing, a right number, and a skipped case with an error."""
    verdict = '```json\n{"equivalent": true, "score": 70, "reason": ""}\n```'
    cases = rows_of(spark, "eval_cases", {"case_id": "a", "result_type": "set", "use_precision": False, "skip": False, "seconds": 1.0, "judge_reply": verdict},
                    {"case_id": "b", "result_type": "scalar", "expected_scalars": [("n", 7.0)], "use_precision": True, "skip": False, "seconds": 2.0, "judge_reply": "no"},
                    {"case_id": "c", "result_type": None, "use_precision": True, "skip": True, "error": "late"})
    cells = rows_of(spark, "result_cells", *[{"case_id": c, "side": s, "row_no": n, "column_name": "v", "value": v} for c, s, n, v in [
        ("a", "truth", 1, "x"), ("a", "truth", 2, "y"), ("a", "truth", 3, "z"), ("a", "candidate", 1, "x"), ("a", "candidate", 2, "y"),
        ("b", "truth", 1, "7"), ("b", "candidate", 1, "7.0"), ("c", "candidate", 1, "1")]])
    card = {r.case_id: tuple(r)[1:] for r in evaluation.validation_scorecard(cases, cells).collect()}
    assert card["a"] == (3, 2, 1.0, False, "recall", 0.6667, True, 70.0)
    assert card["b"][:4] == (1, 1, 2.0, True) and card["b"][4] == "precision" and card["b"][6:] == (False, 0.0)
    assert card["c"] == (0, 1, None, False, None, None, False, 0.0)
    assert [tuple(r) for r in evaluation.scenario_summary(cases, cells).collect()] == [(3, 2, 2 / 3, 3.0, 1.5)]
    assert tuple(evaluation.scenario_summary(cases.limit(0), cells).first()) == (0, 0, None, None, None)
