"""Jobs against their DuckDB reference SQL on the sf0.01 tables."""

import collections
import glob
import math
import os

import duckdb
import pytest

from caregraph import jobs
from caregraph.plans import associations, cleaning, cohorts, graph, timeline

REFERENCE = {
    "clean_patients": cleaning.CLEAN_PATIENTS_SQL, "clean_admissions": cleaning.CLEAN_ADMISSIONS_SQL,
    "clean_diagnoses": cleaning.CLEAN_DIAGNOSES_SQL, "clean_labevents": cleaning.CLEAN_LABEVENTS_SQL,
    "clean_prescriptions": cleaning.CLEAN_PRESCRIPTIONS_SQL, "clean_icd_dictionary": cleaning.CLEAN_ICD_DICTIONARY_SQL,
    "clean_lab_dictionary": cleaning.CLEAN_LAB_DICTIONARY_SQL, "flag_range_outliers": cleaning.FLAG_RANGE_OUTLIERS_SQL,
    "admission_nodes": graph.ADMISSION_NODES_SQL, "labtest_nodes": graph.LABTEST_NODES_SQL,
    "had_admission_edges": graph.HAD_ADMISSION_EDGES_SQL, "belongs_to_category_edges": graph.BELONGS_TO_CATEGORY_EDGES_SQL,
    "top_categories": cohorts.TOP_CATEGORIES_SQL, "most_common_diagnoses": cohorts.MOST_COMMON_DIAGNOSES_SQL,
    "patient_diagnoses": cohorts.PATIENT_DIAGNOSES_SQL, "patient_medications": cohorts.PATIENT_MEDICATIONS_SQL,
    "patient_diagnosis_paths": cohorts.PATIENT_DIAGNOSIS_PATHS_SQL, "drugs_for_condition": cohorts.DRUGS_FOR_CONDITION_SQL,
    "outlier_lab_count": cohorts.OUTLIER_LAB_COUNT_SQL, "flagged_lab_count": cohorts.FLAGGED_LAB_COUNT_SQL,
    "patient_nodes": graph.PATIENT_NODES_SQL, "diagnosis_nodes": graph.DIAGNOSIS_NODES_SQL,
    "medication_nodes": graph.MEDICATION_NODES_SQL, "category_nodes": graph.CATEGORY_NODES_SQL,
    "has_diagnosis_edges": graph.HAS_DIAGNOSIS_EDGES_SQL, "has_lab_result_edges": graph.HAS_LAB_RESULT_EDGES_SQL,
    "has_prescription_edges": graph.HAS_PRESCRIPTION_EDGES_SQL,
    "top_abnormal_labs_for_condition": cohorts.TOP_ABNORMAL_LABS_FOR_CONDITION_SQL,
    "drug_cohort_profile": cohorts.DRUG_COHORT_PROFILE_SQL,
    "age_by_primary_category": cohorts.AGE_BY_PRIMARY_CATEGORY_SQL,
    "patient_summary_all": cohorts.PATIENT_SUMMARY_ALL_SQL,
    "top_abnormal_labs_all_categories": cohorts.TOP_ABNORMAL_LABS_ALL_CATEGORIES_SQL,
    "formulary_drugs_for_condition": cohorts.FORMULARY_DRUGS_FOR_CONDITION_SQL,
    "search_conditions": cohorts.SEARCH_CONDITIONS_SQL,
    "admission_diagnoses": cohorts.ADMISSION_DIAGNOSES_SQL,
    "abnormal_rate_by_lab": cohorts.ABNORMAL_RATE_BY_LAB_SQL,
    "comorbid_conditions": associations.COMORBID_CONDITIONS_SQL,
    "drug_condition_associations": associations.DRUG_CONDITION_ASSOCIATIONS_SQL,
    "patient_timeline": timeline.PATIENT_TIMELINE_SQL, "lab_trend": timeline.LAB_TREND_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(sf001, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_equals_reference_sql(spark, sf001, duck, name):
    got = collections.Counter(tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, sf001).collect())
    want = collections.Counter(tuple(_norm(x) for x in r) for r in duck.execute(REFERENCE[name]).fetchall())
    assert got == want
