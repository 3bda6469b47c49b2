import datetime as dt
import math

from pyspark.sql import functions as F

from caregraph.functions.text import WHITESPACE, strip
from caregraph.plans import cleaning
from caregraph.sources import schemas


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_whitespace_set_matches_python_strip():
    assert len(WHITESPACE) == 29
    sample = "\t  code 　\n"
    assert sample.strip(WHITESPACE) == sample.strip()


def test_strip_removes_any_white_space(spark):
    df = spark.createDataFrame([("\t0389 ",), (None,), ("  ",)], "c string")
    assert [r[0] for r in df.select(strip("c")).collect()] == ["0389", None, ""]


def test_language_sentinel_only_exact_question_mark(spark):
    t = spark.createDataFrame(
        [(1, 10, "?", None, None, 1), (1, 11, "? ", "M", "HOME", 2), (1, 12, None, None, None, 3)],
        "subject_id long, hadm_id long, language string, marital_status string, discharge_location string, _row long")
    out = cleaning.clean_admissions(t)
    assert rows(out, "hadm_id", "language", "marital_status", "discharge_location") == [
        (10, "UNKNOWN", "UNKNOWN", "UNKNOWN"), (11, "? ", "M", "HOME"), (12, None, "UNKNOWN", "UNKNOWN")]


def test_first_row_in_file_order_wins(spark):
    t = spark.createDataFrame([(5, "F", 40, 2), (5, "M", 41, 1), (6, None, None, 3)],
                              "subject_id long, gender string, anchor_age long, _row long")
    out = cleaning.clean_patients(t)
    assert rows(out, "subject_id", "gender", "anchor_age", "_row") == [(5, "M", 41, 1), (6, None, None, 3)]
    assert rows(cleaning.clean_patients(out), "subject_id", "_row") == rows(out, "subject_id", "_row")


def outliers(spark, values, lo, hi):
    t = spark.createDataFrame([(v, lo, hi) for v in values], "valuenum double, ref_range_lower double, ref_range_upper double")
    return [r[0] for r in t.select(cleaning.outlier_mark()).collect()]


def test_outlier_boundaries(spark):
    assert outliers(spark, [-20.0, -20.1, 50.0, 50.1, None, math.nan], 10.0, 20.0) == [
        False, True, False, True, False, False]
    assert outliers(spark, [-1.0, 0.0], None, 20.0) == [True, False]
    assert outliers(spark, [5.0, 5.1], 5.0, 5.0) == [False, True]


def test_lab_copy_without_stay_loses_to_later_copy(spark):
    base = dict(subject_id=1, itemid=50000, charttime=dt.datetime(2150, 1, 1), storetime=dt.datetime(2150, 1, 1),
                value="1", valuenum=1.0, valueuom=" mg ", ref_range_lower=None, ref_range_upper=None, flag=None,
                priority=None, comments=None)
    recs = [dict(base, labevent_id=7, hadm_id=None, _row=1), dict(base, labevent_id=7, hadm_id=20, _row=9),
            dict(base, labevent_id=8, hadm_id=21, valueuom=" ", valuenum=math.nan, flag="abnormal", _row=3)]
    t = spark.createDataFrame([tuple(r[f.name] for f in schemas.LABEVENTS.fields) for r in recs], schemas.LABEVENTS)
    out = cleaning.clean_labevents(t)
    assert rows(out, "labevent_id", "hadm_id", "_row", "flag", "valueuom", "valuenum") == [
        (7, 20, 9, "normal", "mg", 1.0), (8, 21, 3, "abnormal", None, None)]


def test_drug_names_trimmed_and_junk_dropped(spark):
    t = spark.createDataFrame([(None, 1), ("\t", 2), ("nan", 3), ("  Drug A ", 4), ("NaN", 5), ("Drug A", 6)],
                              "drug string, _row long").withColumn("route", F.lit(None).cast("string"))
    out = cleaning.clean_prescriptions(t)
    assert rows(out, "drug", "route", "_row") == [("Drug A", "UNKNOWN", 4), ("Drug A", "UNKNOWN", 6),
                                                  ("NaN", "UNKNOWN", 5)]


def test_lab_labels_filled(spark):
    t = spark.createDataFrame([(1, None), (2, " \t"), (3, " Na ")], "itemid long, label string")
    assert rows(cleaning.clean_lab_dictionary(t), "itemid", "label") == [(1, "Unknown"), (2, "Unknown"), (3, "Na")]


def test_same_code_at_two_ranks_stays_twice(spark):
    t = spark.createDataFrame([(1, 10, 1, "428 ", 9, 1), (1, 10, 4, "428", 9, 2), (1, 10, 4, "401", 9, 3),
                               (1, 10, 2, None, 9, 4)],
                              "subject_id long, hadm_id long, seq_num long, icd_code string, icd_version long, _row long")
    out = cleaning.clean_diagnoses(t)
    assert rows(out, "seq_num", "icd_code", "diagnosis_id") == [(1, "428", "428_v9"), (2, None, None),
                                                                (4, "428", "428_v9")]
