"""Cleaning recipes for the seven raw clinical tables.

Each recipe is a chain of column operators; the only shuffles are the first-row deduplications.
Nulls that carry meaning (no death date, no range bound, a normal flag) are kept or filled exactly
as stated per recipe; no value is imputed from other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.functions.text import WHITESPACE, blank_to_null, nan_to_null, strip
from caregraph.operators.rows import drop_rare_repeats, keep_first

UNKNOWN = "UNKNOWN"


def replace_sentinel(df: DataFrame, column: str, sentinel: str, replacement: str) -> DataFrame:
    """Replace values exactly equal to ``sentinel``; anything else, null included, is unchanged."""
    c = F.col(column)
    return df.withColumn(column, F.when(c == F.lit(sentinel), F.lit(replacement)).otherwise(c))


def fill_constant(df: DataFrame, fills: dict[str, str]) -> DataFrame:
    """Null values of each named column become the given constant."""
    return df.withColumns({k: F.coalesce(F.col(k), F.lit(v)) for k, v in fills.items()})


def outlier_mark(value: str | Column = "valuenum", lower: str | Column = "ref_range_lower",
                 upper: str | Column = "ref_range_upper") -> Column:
    """True when a value lies far outside its reference range; never null.

    With both bounds and width ``w = upper - lower``: strictly below ``lower - 3w`` or strictly
    above ``upper + 3w``. With either bound missing: strictly below zero. A missing value (null or
    NaN) is never an outlier. NaN bounds count as missing.
    """
    v, lo, hi = (nan_to_null(x) for x in (value, lower, upper))
    w = hi - lo
    outside = (v < lo - F.lit(3) * w) | (v > hi + F.lit(3) * w)
    marked = F.when(lo.isNotNull() & hi.isNotNull(), outside).otherwise(v < 0)
    return F.coalesce(marked, F.lit(False))


def flag_range_outliers(labevents: DataFrame) -> DataFrame:
    """Every lab row, unchanged and not deduplicated, with its outlier mark."""
    return labevents.select(
        "_row", "labevent_id", nan_to_null("valuenum").alias("valuenum"),
        "ref_range_lower", "ref_range_upper", outlier_mark().alias("valuenum_outlier"))


def clean_patients(patients: DataFrame) -> DataFrame:
    """First row per ``subject_id`` in file order; values, nulls included, copied unchanged."""
    return keep_first(patients, ["subject_id"])


def clean_admissions(admissions: DataFrame) -> DataFrame:
    """First row per stay; ``?`` language becomes UNKNOWN; missing marital status and discharge
    location become UNKNOWN."""
    out = replace_sentinel(admissions, "language", "?", UNKNOWN)
    out = fill_constant(out, {"marital_status": UNKNOWN, "discharge_location": UNKNOWN})
    return keep_first(out, ["hadm_id"])


def versioned_code_key(df: DataFrame, code: str = "icd_code", version: str = "icd_version",
                       out: str = "diagnosis_id") -> DataFrame:
    """Trim the code and add ``{code}_v{version}`` (null when the code is null)."""
    df = df.withColumn(code, strip(code))
    return df.withColumn(out, F.concat(F.col(code), F.lit("_v"), F.col(version).cast("string")))


def clean_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Trimmed codes with a versioned key; first row per ranked position of a stay."""
    return keep_first(versioned_code_key(diagnoses), ["subject_id", "hadm_id", "seq_num"])


def require_key(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNotNull())


def clean_labevents(labevents: DataFrame) -> DataFrame:
    """Drop results without a stay, keep the first row per ``labevent_id`` among the rest, fill the
    flag, tidy the unit and add the outlier mark.

    The stay filter runs before deduplication, so an earlier copy that lost its stay gives way
    to a later copy that has one. It is pushed into the Parquet scan.
    """
    out = require_key(labevents, "hadm_id")
    out = out.withColumns({
        "flag": F.coalesce(F.col("flag"), F.lit("normal")),
        "valueuom": blank_to_null("valueuom"),
        "valuenum": nan_to_null("valuenum"),
    })
    out = out.withColumn("valuenum_outlier", outlier_mark())
    return drop_rare_repeats(out, "labevent_id")


def require_text(df: DataFrame, column: str, junk=("", "nan")) -> DataFrame:
    """Trim the column and drop rows whose text is null or one of ``junk`` (exact, case kept)."""
    df = df.withColumn(column, strip(column))
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(junk)))


def clean_prescriptions(prescriptions: DataFrame) -> DataFrame:
    """Trimmed drug names, orders without a usable name dropped, missing route UNKNOWN.

    Repeated orders are legitimate and all stay; no shuffle.
    """
    return fill_constant(require_text(prescriptions, "drug"), {"route": UNKNOWN})


def clean_icd_dictionary(d_icd: DataFrame) -> DataFrame:
    """Trim the codes; every row kept; titles untouched."""
    return d_icd.withColumn("icd_code", strip("icd_code"))


def clean_lab_dictionary(d_labitems: DataFrame) -> DataFrame:
    """Trim labels; a null or blank label becomes ``Unknown``. No deduplication."""
    return d_labitems.withColumn("label", F.coalesce(blank_to_null("label"), F.lit("Unknown")))


RECIPES = {
    "patients": clean_patients,
    "admissions": clean_admissions,
    "diagnoses_icd": clean_diagnoses,
    "labevents": clean_labevents,
    "prescriptions": clean_prescriptions,
    "d_icd_diagnoses": clean_icd_dictionary,
    "d_labitems": clean_lab_dictionary,
}


# ---------------------------------------------------------------- reference SQL (DuckDB)

_WS = "'" + WHITESPACE + "'"

# Cleaned tables as common table expressions over the raw tables, for DuckDB.
CLEANED_TABLES_SQL = f"""
c_patients AS (
  SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY _row) = 1),
c_admissions AS (
  SELECT subject_id, hadm_id, admittime, dischtime, deathtime, admission_type, admission_location,
         coalesce(discharge_location, 'UNKNOWN') AS discharge_location, insurance,
         CASE WHEN language = '?' THEN 'UNKNOWN' ELSE language END AS language,
         coalesce(marital_status, 'UNKNOWN') AS marital_status, race, edregtime, edouttime,
         hospital_expire_flag, _row
  FROM admissions QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY _row) = 1),
c_diagnoses AS (
  SELECT subject_id, hadm_id, seq_num, trim(icd_code, {_WS}) AS icd_code, icd_version, _row,
         trim(icd_code, {_WS}) || '_v' || CAST(icd_version AS VARCHAR) AS diagnosis_id
  FROM diagnoses_icd QUALIFY row_number() OVER (PARTITION BY subject_id, hadm_id, seq_num ORDER BY _row) = 1),
lab_in AS (
  SELECT *, CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END AS v,
         CASE WHEN isnan(ref_range_lower) THEN NULL ELSE ref_range_lower END AS lo,
         CASE WHEN isnan(ref_range_upper) THEN NULL ELSE ref_range_upper END AS hi
  FROM labevents),
lab_marked AS (
  SELECT *, coalesce(CASE WHEN lo IS NOT NULL AND hi IS NOT NULL
                          THEN v < lo - 3 * (hi - lo) OR v > hi + 3 * (hi - lo)
                          ELSE v < 0 END, false) AS valuenum_outlier
  FROM lab_in),
c_labevents AS (
  SELECT labevent_id, subject_id, hadm_id, itemid, charttime, storetime, value, v AS valuenum,
         nullif(trim(valueuom, {_WS}), '') AS valueuom, ref_range_lower, ref_range_upper,
         coalesce(flag, 'normal') AS flag, priority, comments, _row, valuenum_outlier
  FROM lab_marked WHERE hadm_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY labevent_id ORDER BY _row) = 1),
c_prescriptions AS (
  SELECT subject_id, hadm_id, starttime, stoptime, drug_type, trim(drug, {_WS}) AS drug, dose_val_rx,
         dose_unit_rx, coalesce(route, 'UNKNOWN') AS route, _row
  FROM prescriptions WHERE trim(drug, {_WS}) IS NOT NULL AND trim(drug, {_WS}) NOT IN ('', 'nan')),
c_d_icd AS (SELECT trim(icd_code, {_WS}) AS icd_code, icd_version, long_title, _row FROM d_icd_diagnoses),
c_d_lab AS (
  SELECT itemid, coalesce(nullif(trim(label, {_WS}), ''), 'Unknown') AS label, fluid, category, _row
  FROM d_labitems)
"""

CLEAN_PATIENTS_SQL = f"WITH {CLEANED_TABLES_SQL} SELECT * FROM c_patients"
CLEAN_ADMISSIONS_SQL = f"WITH {CLEANED_TABLES_SQL} SELECT * FROM c_admissions"
CLEAN_DIAGNOSES_SQL = f"WITH {CLEANED_TABLES_SQL} SELECT * FROM c_diagnoses"
CLEAN_LABEVENTS_SQL = f"WITH {CLEANED_TABLES_SQL} SELECT * FROM c_labevents"
CLEAN_PRESCRIPTIONS_SQL = f"WITH {CLEANED_TABLES_SQL} SELECT * FROM c_prescriptions"
CLEAN_ICD_DICTIONARY_SQL = f"WITH {CLEANED_TABLES_SQL} SELECT * FROM c_d_icd"
CLEAN_LAB_DICTIONARY_SQL = f"WITH {CLEANED_TABLES_SQL} SELECT * FROM c_d_lab"
FLAG_RANGE_OUTLIERS_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT _row, labevent_id, v AS valuenum, ref_range_lower, ref_range_upper, valuenum_outlier FROM lab_marked"""
