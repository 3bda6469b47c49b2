"""Declared schemas of the raw hospital tables and of the service logs.

Types are declared, never inferred: inference would read the code ``0389`` as the number 389 and
guess differently for every file. Ids are 64-bit integers and times are zone-less.
``_row`` is the row's position in its source file; it decides which row is "first" or "last".
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D, TS = StringType(), LongType(), DoubleType(), TimestampNTZType()

PATIENTS = _schema(
    ("subject_id", L), ("gender", S), ("anchor_age", L), ("anchor_year", L),
    ("anchor_year_group", S), ("dod", DateType()), ("_row", L),
)

ADMISSIONS = _schema(
    ("subject_id", L), ("hadm_id", L), ("admittime", TS), ("dischtime", TS), ("deathtime", TS),
    ("admission_type", S), ("admission_location", S), ("discharge_location", S), ("insurance", S),
    ("language", S), ("marital_status", S), ("race", S), ("edregtime", TS), ("edouttime", TS),
    ("hospital_expire_flag", L), ("_row", L),
)

DIAGNOSES_ICD = _schema(
    ("subject_id", L), ("hadm_id", L), ("seq_num", L), ("icd_code", S), ("icd_version", L), ("_row", L),
)

D_ICD_DIAGNOSES = _schema(("icd_code", S), ("icd_version", L), ("long_title", S), ("_row", L))

D_LABITEMS = _schema(("itemid", L), ("label", S), ("fluid", S), ("category", S), ("_row", L))

LABEVENTS = _schema(
    ("labevent_id", L), ("subject_id", L), ("hadm_id", L), ("itemid", L), ("charttime", TS),
    ("storetime", TS), ("value", S), ("valuenum", D), ("valueuom", S), ("ref_range_lower", D),
    ("ref_range_upper", D), ("flag", S), ("priority", S), ("comments", S), ("_row", L),
)

PRESCRIPTIONS = _schema(
    ("subject_id", L), ("hadm_id", L), ("starttime", TS), ("stoptime", TS), ("drug_type", S),
    ("drug", S), ("dose_val_rx", S), ("dose_unit_rx", S), ("route", S), ("_row", L),
)

REQUESTS = _schema(
    ("request_id", S), ("part_no", IntegerType()), ("kind", S), ("question", S), ("subject_id", L),
    ("hadm_id", L), ("term", S), ("row_limit", IntegerType()),
)

DECOMPOSITIONS = _schema(("request_id", S), ("reply", S))

EVAL_CASES = StructType([
    StructField("case_id", S), StructField("question", S), StructField("result_type", S),
    StructField("expected_scalars", ArrayType(StructType([
        StructField("name", S), StructField("value", D)]))),
    StructField("use_precision", BooleanType()), StructField("skip", BooleanType()),
    StructField("judge_reply", S), StructField("seconds", D), StructField("error", S),
])

RESULT_CELLS = _schema(("case_id", S), ("side", S), ("row_no", L), ("column_name", S), ("value", S))

LINEAGE_LOG = StructType([
    StructField("transformation_id", S), StructField("transform_type", S),
    StructField("source_fields", ArrayType(S)), StructField("target_fields", ArrayType(S)),
    StructField("logic", S), StructField("script_ref", S), StructField("timestamp", TS),
    StructField("records_affected", L), StructField("records_rejected", L),
])

# The seven raw clinical tables, in the order a cleaning run processes them.
CLINICAL = {
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "diagnoses_icd": DIAGNOSES_ICD,
    "labevents": LABEVENTS,
    "prescriptions": PRESCRIPTIONS,
    "d_icd_diagnoses": D_ICD_DIAGNOSES,
    "d_labitems": D_LABITEMS,
}

SERVICE = {
    "requests": REQUESTS,
    "decompositions": DECOMPOSITIONS,
    "eval_cases": EVAL_CASES,
    "result_cells": RESULT_CELLS,
    "lineage_log": LINEAGE_LOG,
}

ALL = {**CLINICAL, **SERVICE}
