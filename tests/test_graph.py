import json

from pyspark.sql import functions as F

from caregraph.plans import cohorts, evidence, graph, graph_store


def test_medication_ids_follow_code_point_order(spark):
    rx = spark.createDataFrame([("b",), ("B",), ("*NF* x",), ("0.9% y",), ("b",)], "drug string")
    out = {r.drugName: r.id for r in graph.medication_nodes(rx).collect()}
    assert out == {"b": "med_3", "B": "med_2", "*NF* x": "med_0", "0.9% y": "med_1"}


def test_category_title_from_exact_entry_then_first_child(spark):
    d_icd = spark.createDataFrame(
        [("4281", 9, "child one", 1), ("4280", 9, "child zero", 2), ("V10", 9, "v ten", 3), ("401", 9, "exact", 5),
         ("4011", 9, "child of 401", 4)],
        "icd_code string, icd_version long, long_title string, _row long")
    diag = spark.createDataFrame([("4280", 9), ("V1", 9), ("4011", 9), ("999", 9)], "icdCode string, icdVersion long")
    out = {r.id: r.title for r in graph.category_nodes(diag, d_icd).collect()}
    assert out == {"icd_428_v9": "child one", "icd_V1_v9": "v ten", "icd_401_v9": "exact", "icd_999_v9": "Unknown"}


def test_merge_keeps_last_rank(spark):
    cands = spark.createDataFrame([("a_1", "d_428_9", 1, 10), ("a_1", "d_428_9", 4, 11)],
                                  "src string, dst string, seqNum long, _row long")
    assert [tuple(r) for r in graph.merge_edges(cands, ["seqNum"]).collect()] == [("a_1", "d_428_9", 4)]


def test_upsert_last_row_wins_with_nulls(spark):
    raw = spark.createDataFrame([(1, "F", 30, 2100, 1), (1, None, 31, 2101, 2)],
                                "subject_id long, gender string, anchor_age long, anchor_year long, _row long")
    once = graph_store.upsert_patient_nodes(raw)
    assert [tuple(r) for r in once.collect()] == [("p_1", 1, None, 31, 2101)]
    again = graph_store.upsert_patient_nodes(raw, once.withColumn("_row", F.lit(2).cast("long")))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def small_graph(spark):
    g = graph.Graph()
    g.nodes["Patient"] = spark.createDataFrame([("p_1", 1, "F", 20, 2100), ("p_2", 2, "M", 80, 2100)],
                                               "id string, subjectId long, gender string, anchorAge long, anchorYear long")
    g.nodes["Admission"] = spark.createDataFrame([("a_1", 1), ("a_2", 2)], "id string, hadmId long")
    g.nodes["Diagnosis"] = spark.createDataFrame(
        [("d_A_9", "A", 9, "Heart failure x"), ("d_B_9", "B", 9, "Heart failure y"), ("d_C_9", "C", 9, "Other")],
        "id string, icdCode string, icdVersion long, icdTitle string")
    g.nodes["ICD_Category"] = spark.createDataFrame(
        [("icd_A_v9", "A", 9, "Heart failure"), ("icd_B_v9", "B", 9, "Heart failure"), ("icd_C_v9", "C", 9, "Other")],
        "id string, code string, icdVersion long, title string")
    g.nodes["LabTest"] = spark.createDataFrame([("lt_1", 1, "Na", "Blood", "Chem")],
                                               "id string, itemId long, label string, fluid string, category string")
    g.nodes["Medication"] = spark.createDataFrame([("med_0", "Aspirin 81")], "id string, drugName string")
    g.edges["HAD_ADMISSION"] = spark.createDataFrame([("h1", "p_1", "a_1"), ("h2", "p_2", "a_2")],
                                                     "edge_id string, src string, dst string")
    g.edges["HAS_DIAGNOSIS"] = spark.createDataFrame(
        [("x1", "a_1", "d_C_9", 1), ("x2", "a_2", "d_A_9", 1), ("x3", "a_2", "d_B_9", 2), ("x4", "a_2", "d_C_9", 3)],
        "edge_id string, src string, dst string, seqNum long")
    g.edges["BELONGS_TO_CATEGORY"] = spark.createDataFrame(
        [("b1", "d_A_9", "icd_A_v9"), ("b2", "d_B_9", "icd_B_v9"), ("b3", "d_C_9", "icd_C_v9")],
        "edge_id string, src string, dst string")
    g.edges["HAS_LAB_RESULT"] = spark.createDataFrame(
        [(f"l{i}", "a_2", "lt_1", "abnormal", False) for i in range(3)] + [("l9", "a_1", "lt_1", "normal", True)],
        "edge_id string, src string, dst string, flag string, outlier boolean")
    g.edges["HAS_PRESCRIPTION"] = spark.createDataFrame([("r1", "a_1", "med_0"), ("r2", "a_2", "med_0")],
                                                        "edge_id string, src string, dst string")
    return g


def test_abnormal_result_counts_once_per_matching_diagnosis(spark):
    g = small_graph(spark)
    out = cohorts.ask(g, spark, cohorts.top_abnormal_labs_for_condition, term="HEART failure").collect()
    assert [tuple(r) for r in out] == [("Na", 6)]


def test_cohort_mean_age_is_over_paths(spark):
    g = small_graph(spark)
    r = cohorts.ask(g, spark, cohorts.drug_cohort_profile, term="Aspirin").first()
    assert r.averageAge == 65.0 and r.genderCount == 2 and r.genders == ["F", "M"]
    assert r.commonDiagnoses == ["Heart failure x", "Heart failure y", "Other"]
    none = cohorts.ask(g, spark, cohorts.drug_cohort_profile, term="aspirin").first()
    assert none.averageAge is None and none.genderCount == 0 and none.commonDiagnoses == []


def test_unknown_patient(spark):
    g = small_graph(spark)
    assert cohorts.ask(g, spark, cohorts.admission_count, subject_id=99).count() == 0
    assert tuple(cohorts.ask(g, spark, cohorts.patient_summary, subject_id=99).first()) == (0, 0, 0)
    assert tuple(cohorts.ask(g, spark, cohorts.flagged_lab_count, subject_id=99).first()) == (0,)
    assert cohorts.ask(g, spark, cohorts.outlier_lab_count, subject_id=2).count() == 0


def test_search_matches_short_and_long_terms(spark):
    g = small_graph(spark)
    params = spark.createDataFrame([("r", 1, None, None, "FAIL"), ("r", 2, None, None, ""), ("r", 3, None, None, None),
                                    ("r", 4, None, None, "x")], cohorts.PARAMS_SCHEMA)
    out = cohorts.search_conditions(g, params).groupBy("part_no").count().collect()
    assert sorted(map(tuple, out)) == [(1, 4), (2, 6), (4, 1)]


def test_row_limit_replaces_the_own_limit(spark):
    """Made-up patient with 57 diagnoses and results of 12 labs."""
    g = small_graph(spark)
    g.nodes["Diagnosis"] = spark.createDataFrame([(f"d_{i}", f"{i}", 9, f"Title {i:02d}") for i in range(57)], "id string, icdCode string, icdVersion long, icdTitle string")
    g.nodes["LabTest"] = spark.createDataFrame([(f"lt_{i}", f"Lab {i:02d}") for i in range(12)], "id string, label string")
    g.edges["HAS_DIAGNOSIS"] = spark.createDataFrame([(f"x{i}", "a_1", f"d_{i}", i) for i in range(57)], "edge_id string, src string, dst string, seqNum long")
    g.edges["BELONGS_TO_CATEGORY"] = spark.createDataFrame([(f"b{i}", f"d_{i}", "icd_A_v9") for i in range(57)], "edge_id string, src string, dst string")
    g.edges["HAS_LAB_RESULT"] = spark.createDataFrame([(f"l{i}", "a_1", f"lt_{i}", "abnormal", False) for i in range(12)],
                                                      "edge_id string, src string, dst string, flag string, outlier boolean")
    want = [("patient_diagnoses", 50, 50), ("patient_diagnoses", None, 20), ("patient_diagnoses", 0, 0), ("top_abnormal_labs_for_condition", 10, 10),
            ("top_abnormal_labs_for_condition", None, 5), ("most_common_diagnoses", 30, 30), ("most_common_diagnoses", None, 10), ("search_conditions", 1, 1),
            ("no_such_kind", 5, 1)]
    asked = spark.createDataFrame([(f"r{i}", 1, kind, "Why?", 1, None, "heart", limit) for i, (kind, limit, _) in enumerate(want)],
                                  "request_id string, part_no int, kind string, question string, subject_id long, hadm_id long, term string, row_limit int")
    answers = evidence.batch_retrieve(g, asked).persist()
    rows = {r.request_id: r["count"] for r in answers.groupBy("request_id").count().collect()}
    assert [rows.get(f"r{i}", 0) for i in range(len(want))] == [n for _, _, n in want]

    shown = {r.request_id: r for r in evidence.evidence_context(answers, asked).collect()}
    assert [shown[f"r{i}"].rows_shown for i in range(len(want))] == [n for _, _, n in want]
    assert [d["icdTitle"] for d in json.loads(shown["r0"].context)] == [f"Title {i:02d}" for i in range(50)]
    assert shown["r2"].context == "[]" and "no_such_kind" in json.loads(shown["r8"].context)[0]["error"]


def test_context_of_several_parts_is_cut(spark):
    asked = spark.createDataFrame([("r", p, f"Question {p}?") for p in (1, 3, 3)], "request_id string, part_no int, question string")
    rows = [("r", 1, i, json.dumps({"n": "x" * 90}), None) for i in range(1, 41)]
    r = evidence.evidence_context(spark.createDataFrame(rows, "request_id string, part_no int, row_no int, result string, error string"), asked).first()
    first, second = r.context.split("\n--- Sub-question ")[1:]
    assert first.startswith("1: Question 1? ---\nResults: [") and first.endswith("... (truncated)\n") and len(first) == len("1: Question 1? ---\nResults: ") + 1500 + 16
    assert second == "2: Question 3? ---\nResults: []\n" and (r.parts, r.rows_shown) == (2, 30)


def test_evidence_of_every_question_kind(spark):
    want = [("admission_count", 1, None, None, "h1"), ("patient_diagnoses", 1, None, None, "h1 x1"), ("patient_summary", 2, None, None, "h2 x2 x3 x4"),
            ("patient_medications", 2, None, None, "h2 r2"), ("outlier_lab_count", 1, None, None, "h1 l9"),
            ("flagged_lab_count", 2, None, None, "h2 l0 l1 l2"), ("admission_diagnoses", 2, 2, None, "h2 x2 x3 x4"),
            ("admission_diagnoses", 2, 1, None, ""), ("drugs_for_condition", None, None, "HEART", "b1 b2 h2 r2 x2 x3"),
            ("formulary_drugs_for_condition", None, None, "heart", "b1 b2 r2 x2 x3"),
            ("top_abnormal_labs_for_condition", None, None, "heart", "b1 b2 h2 l0 l1 l2 x2 x3"),
            ("drug_cohort_profile", None, None, "Aspirin", "h1 h2 r1 r2 x1 x2 x3 x4"), ("drug_cohort_profile", None, None, "aspirin", ""),
            ("search_conditions", None, None, "other", ""), ("top_categories", None, None, None, "b1 b2 b3"),
            ("most_common_diagnoses", None, None, None, "x1 x2 x3 x4"), ("age_by_primary_category", None, None, None, "b1 b3 h1 h2 x1 x2"),
            ("patient_diagnoses", 1, None, None, "h1 x1"), ("unheard_of", 1, None, None, "")]
    asked = spark.createDataFrame([(f"r{i}", 1, *w[:4]) for i, w in enumerate(want)],
                                  "request_id string, part_no int, kind string, subject_id long, hadm_id long, term string")
    found = {}
    for r in evidence.evidence_subgraph(small_graph(spark), asked).collect():
        found.setdefault((r.request_id, r.element), []).append(r.id)
    assert [" ".join(sorted(found.get((f"r{i}", "edge"), []))) for i in range(len(want))] == [w[4] for w in want]
    assert sorted(found["r13", "node"]) == ["d_C_9", "icd_C_v9"] and sorted(found["r1", "node"]) == ["a_1", "d_C_9", "p_1"]
    few = evidence.evidence_paths(small_graph(spark), asked, 2).groupBy("request_id").count().collect()
    assert {r.request_id: r["count"] for r in few}["r10"] == 2 and max(r["count"] for r in few) == 2
