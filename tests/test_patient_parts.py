"""Questions about one patient read one part of the stored edges."""

import re

import pytest

from caregraph import jobs
from caregraph.plans import cohorts

QUESTIONS = {"admission_count": 1, "outlier_lab_count": 2, "flagged_lab_count": 2, "patient_diagnoses": 2, "admission_diagnoses": 2,
             "patient_medications": 2, "patient_summary": 3}


@pytest.mark.parametrize("name", QUESTIONS)
def test_one_part_is_read(spark, sf0001, name):
    g = jobs.graph_of(spark, sf0001, parts=5)
    asked = cohorts.ask(g, spark, getattr(cohorts, name), subject_id=cohorts.DEFAULT_SUBJECT)
    plan = asked._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "src#" in line]
    assert len(scans) >= QUESTIONS[name] and all(re.search(r"PartitionFilters: \[isnotnull\(part#\d+\), \(part#\d+ = \d\)\]", s) for s in scans)
    whole = getattr(cohorts, name)(g, cohorts.one_request(spark, subject_id=cohorts.DEFAULT_SUBJECT)).orderBy("_ord").drop(*cohorts.KEY, "_ord")
    assert asked.collect() == whole.collect()


def test_parts_hold_all_edges_once(spark, sf0001):
    g, built = jobs.graph_of(spark, sf0001, parts=5), jobs.build_graph(jobs.cleaned_tables(spark, sf0001))
    for name in ("HAD_ADMISSION", "HAS_DIAGNOSIS", "HAS_LAB_RESULT"):
        assert jobs.same_rows(g.edges[name], built.edges[name])
        assert g.parted[name].select("part").distinct().count() > 1
