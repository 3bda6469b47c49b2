from caregraph import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_or_cartesian_product(spark, sf0001):
    for name in ("top_abnormal_labs_for_condition", "drug_cohort_profile", "clean_labevents", "batch_retrieve"):
        text = plan_text(getattr(jobs, name)(spark, sf0001))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
        assert "CartesianProduct" not in text


def test_lab_cleaning_pushes_filter_to_scan(spark, sf0001):
    text = jobs.clean_labevents(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(hadm_id)" in text


def test_cleaning_run_counts_and_quality(spark, sf0001):
    summary = {r.table: (r.raw_rows, r.kept_rows, r.filtered_rows) for r in jobs.etl_run(spark, sf0001).collect()}
    assert set(summary) == {"patients", "admissions", "diagnoses_icd", "labevents", "prescriptions",
                            "d_icd_diagnoses", "d_labitems"}
    assert all(raw == kept + dropped for raw, kept, dropped in summary.values())
    suite = {r.table: r.rules for r in jobs.quality_suite(spark, sf0001).collect()}
    assert suite[None] == 45


def test_round_trips_are_lossless(spark, sf0001):
    assert all(r.equal for r in jobs.cleaned_roundtrip(spark, sf0001).collect())
    assert all(r.equal for r in jobs.graph_import(spark, sf0001).collect())


def test_graph_counts_and_lineage_records(spark, sf0001):
    nodes = {r.label: r["count"] for r in jobs.node_counts(spark, sf0001).collect()}
    assert nodes[None] == sum(v for k, v in nodes.items() if k is not None)
    recs = jobs.lineage_records(spark, sf0001).orderBy("transformation_id").collect()
    assert [r.transformation_id for r in recs] == [f"t_{i:03d}" for i in range(1, 11)]
    assert [r.records_rejected > 0 for r in recs].count(True) <= 1
