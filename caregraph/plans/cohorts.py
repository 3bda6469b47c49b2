"""Patient and cohort questions over the clinical graph.

Every question is written once, for a whole table of requests: ``params`` holds one row per
request part with ``request_id, part_no`` and whichever of ``subject_id, hadm_id, term`` the
question needs. The result carries the request key, the question's columns and ``_ord``, a sort
key that gives the question's own row order. Asking one question is the same plan over a
one-row parameter table (``ask``), so a batch of thousands of requests costs one job per
question kind rather than one per request.

Counts and means are over graph paths, as in the pattern they answer: a lab result counts once
per matching diagnosis of its stay, a prescription-by-diagnosis pair once per pair. Such weights
are computed per stay first and multiplied in, so no diagnosis-by-drug product is materialized.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from caregraph.functions.text import prefixed_id
from caregraph.operators.rows import top_per_group
from caregraph.operators.search import contains_join
from caregraph.plans.graph import Graph

KEY = ["request_id", "part_no"]

PARAMS_SCHEMA = StructType([
    StructField("request_id", StringType()), StructField("part_no", IntegerType()),
    StructField("subject_id", LongType()), StructField("hadm_id", LongType()), StructField("term", StringType()),
])

DEFAULT_SUBJECT = 10000001


def _ord(*cols: Column) -> Column:
    return F.struct(*cols).alias("_ord")


# ---------------------------------------------------------------- shared path pieces

def patient_stays(g: Graph, params: DataFrame) -> DataFrame:
    """(key, patient, stay) for every HAD_ADMISSION edge of each request's patient."""
    asked = params.select(*KEY, prefixed_id("p_", "subject_id").alias("patient"))
    had = g.edges["HAD_ADMISSION"].select(F.col("src").alias("patient"), F.col("dst").alias("stay"))
    return asked.join(had, "patient")


def matching_categories(g: Graph, params: DataFrame) -> DataFrame:
    """(key, category) for categories whose lower-cased title contains the lower-cased term."""
    cats = g.nodes["ICD_Category"].select(F.col("id").alias("category"), "title")
    hits = contains_join(params.select(*KEY, "term"), "term", cats, "title")
    return hits.select(*KEY, "category")


def matching_diagnosis_stays(g: Graph, params: DataFrame) -> DataFrame:
    """(key, stay, diagnosis): one row per HAS_DIAGNOSIS edge into a diagnosis of a matching category."""
    bc = g.edges["BELONGS_TO_CATEGORY"].select(F.col("src").alias("diagnosis"), F.col("dst").alias("category"))
    diags = matching_categories(g, params).join(bc, "category").select(*KEY, "diagnosis")
    hd = g.edges["HAS_DIAGNOSIS"].select(F.col("src").alias("stay"), F.col("dst").alias("diagnosis"))
    return diags.join(hd, "diagnosis")


def admitted_stays(g: Graph) -> DataFrame:
    """Stays reached by a HAD_ADMISSION edge from a Patient."""
    return g.edges["HAD_ADMISSION"].select(F.col("dst").alias("stay"))


def lab_labels(g: Graph) -> DataFrame:
    """LabTest id to label; one row per lab dictionary item (fixed size, broadcast)."""
    return F.broadcast(g.nodes["LabTest"].select(F.col("id").alias("labtest"), "label"))


def abnormal_by_stay_label(g: Graph, flag: str = "abnormal", stays: DataFrame | None = None) -> DataFrame:
    """(stay, label, n): lab edges with the given flag, pre-aggregated per stay and label; only those of ``stays`` if given.

    Summing per stay before joining a cohort keeps the join input at one row per stay and label
    instead of one per measurement.
    """
    labs = g.edges["HAS_LAB_RESULT"].filter(F.col("flag") == F.lit(flag)).select(
        F.col("src").alias("stay"), F.col("dst").alias("labtest"))
    if stays is not None:
        labs = labs.join(stays.select("stay"), "stay", "left_semi")
    return labs.join(lab_labels(g), "labtest").groupBy("stay", "label").agg(F.count(F.lit(1)).alias("n"))


def in_formulary(name: Column) -> Column:
    """Whether a drug name lacks the mark of drugs outside the formulary."""
    return ~F.lower(name).startswith("*nf")


# ---------------------------------------------------------------- per-patient questions

def admission_count(g: Graph, params: DataFrame) -> DataFrame:
    """Stays of the patient; no row when there are none."""
    out = patient_stays(g, params).groupBy(*KEY, "patient").agg(F.count("stay").alias("admission_count"))
    return out.select(*KEY, "patient", "admission_count", _ord(F.lit(0)))


def outlier_lab_count(g: Graph, params: DataFrame) -> DataFrame:
    """The patient's lab results marked as outliers by the range rule; no row when there are none."""
    labs = g.edges["HAS_LAB_RESULT"].filter(F.col("outlier")).select(F.col("src").alias("stay"))
    out = patient_stays(g, params).join(labs, "stay").groupBy(*KEY, "patient").agg(
        F.count(F.lit(1)).alias("abnormal_count"))
    return out.select(*KEY, "patient", "abnormal_count", _ord(F.lit(0)))


def flagged_lab_count(g: Graph, params: DataFrame) -> DataFrame:
    """The patient's lab results flagged exactly 'abnormal'; always one row, 0 when none."""
    labs = g.edges["HAS_LAB_RESULT"].filter(F.col("flag") == F.lit("abnormal")).select(F.col("src").alias("stay"))
    counts = patient_stays(g, params).join(labs, "stay").groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    out = params.select(*KEY).join(counts, KEY, "left")
    return out.select(*KEY, F.coalesce("n", F.lit(0)).cast("bigint").alias("abnormalLabResults"), _ord(F.lit(0)))


def admission_diagnoses(g: Graph, params: DataFrame) -> DataFrame:
    """Sorted diagnosis titles of one stay of the patient (default: the patient's smallest stay id).

    A stay that is not the patient's gives no rows.
    """
    stays = patient_stays(g, params).join(
        g.nodes["Admission"].select(F.col("id").alias("stay"), "hadmId"), "stay")
    first = stays.groupBy(*KEY).agg(F.min("hadmId").alias("_first"))
    target = params.select(*KEY, "hadm_id").join(first, KEY, "left").select(
        *KEY, prefixed_id("a_", F.coalesce("hadm_id", "_first")).alias("stay"))
    owned = target.join(stays.select(*KEY, "stay"), [*KEY, "stay"], "left_semi")
    hd = g.edges["HAS_DIAGNOSIS"].select(F.col("src").alias("stay"), F.col("dst").alias("diagnosis"))
    titles = g.nodes["Diagnosis"].select(F.col("id").alias("diagnosis"), "icdTitle")
    out = owned.join(hd, "stay").join(titles, "diagnosis")
    return out.select(*KEY, "icdTitle", _ord(F.col("icdTitle"), F.col("diagnosis")))


def patient_diagnoses(g: Graph, params: DataFrame, limit: int = 20) -> DataFrame:
    """The first ``limit`` diagnosis titles over all of the patient's stays, repeats kept."""
    hd = g.edges["HAS_DIAGNOSIS"].select(F.col("src").alias("stay"), F.col("dst").alias("diagnosis"))
    titles = g.nodes["Diagnosis"].select(F.col("id").alias("diagnosis"), "icdTitle")
    paths = patient_stays(g, params).join(hd, "stay").join(titles, "diagnosis")
    top = top_per_group(paths, KEY, [F.col("icdTitle"), F.col("stay"), F.col("diagnosis")], limit, "_r")
    return top.select(*KEY, "icdTitle", _ord(F.col("_r")))


def patient_medications(g: Graph, params: DataFrame) -> DataFrame:
    """Distinct formulary drugs prescribed in the patient's stays (names starting '*nf' left out)."""
    hp = g.edges["HAS_PRESCRIPTION"].select(F.col("src").alias("stay"), F.col("dst").alias("medication"))
    meds = g.nodes["Medication"].select(F.col("id").alias("medication"), "drugName")
    used = patient_stays(g, params).join(hp, "stay").select(*KEY, "medication").distinct()
    out = used.join(meds, "medication").filter(in_formulary(F.col("drugName"))).select(*KEY, "drugName").distinct()
    return out.select(*KEY, "drugName", _ord(F.col("drugName")))


def _patient_totals(g: Graph, stays: DataFrame, group: list[str]) -> DataFrame:
    """Distinct stays, diagnoses and drugs per group, each branch aggregated on its own."""
    hd = g.edges["HAS_DIAGNOSIS"].select(F.col("src").alias("stay"), F.col("dst").alias("node"))
    hp = g.edges["HAS_PRESCRIPTION"].select(F.col("src").alias("stay"), F.col("dst").alias("node"))
    adm = stays.groupBy(*group).agg(F.count_distinct("stay").alias("total_admissions"))
    dx = stays.join(hd, "stay").select(*group, "node").distinct().groupBy(*group).agg(
        F.count(F.lit(1)).alias("total_diagnoses"))
    rx = stays.join(hp, "stay").select(*group, "node").distinct().groupBy(*group).agg(
        F.count(F.lit(1)).alias("total_medications"))
    return adm.join(dx, group, "left").join(rx, group, "left")


def patient_summary(g: Graph, params: DataFrame) -> DataFrame:
    """Distinct stays, diagnoses and drugs of the patient; always one row (zeros when unknown)."""
    totals = _patient_totals(g, patient_stays(g, params), KEY)
    out = params.select(*KEY).join(totals, KEY, "left")
    return out.select(*KEY, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                              for c in ("total_admissions", "total_diagnoses", "total_medications")],
                      _ord(F.lit(0)))


def patient_summary_all(g: Graph) -> DataFrame:
    """The patient summary of every Patient node, zeros for patients without stays."""
    stays = g.edges["HAD_ADMISSION"].select(F.col("src").alias("patient"), F.col("dst").alias("stay"))
    totals = _patient_totals(g, stays, ["patient"])
    people = g.nodes["Patient"].select(F.col("id").alias("patient"), F.col("subjectId").alias("subject_id"))
    out = people.join(totals, "patient", "left")
    return out.select("subject_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                      for c in ("total_admissions", "total_diagnoses", "total_medications")])


# ---------------------------------------------------------------- condition and drug cohorts

def formulary_drugs_for_condition(g: Graph, params: DataFrame) -> DataFrame:
    """Sorted distinct formulary drugs ordered in stays with a diagnosis in a matching category."""
    stays = matching_diagnosis_stays(g, params).select(*KEY, "stay").distinct()
    hp = g.edges["HAS_PRESCRIPTION"].select(F.col("src").alias("stay"), F.col("dst").alias("medication"))
    meds = g.nodes["Medication"].select(F.col("id").alias("medication"), "drugName")
    used = stays.join(hp, "stay").select(*KEY, "medication").distinct().join(meds, "medication")
    out = used.filter(in_formulary(F.col("drugName"))).select(*KEY, F.col("drugName").alias("medication"))
    return out.select(*KEY, "medication", _ord(F.col("medication")))


def drugs_for_condition(g: Graph, params: DataFrame, limit: int = 20) -> DataFrame:
    """The first ``limit`` distinct drugs (no formulary filter) of admitted stays with a matching
    diagnosis."""
    stays = matching_diagnosis_stays(g, params).select(*KEY, "stay").distinct()
    stays = stays.join(admitted_stays(g), "stay", "left_semi")
    hp = g.edges["HAS_PRESCRIPTION"].select(F.col("src").alias("stay"), F.col("dst").alias("medication"))
    meds = g.nodes["Medication"].select(F.col("id").alias("medication"), "drugName")
    names = stays.join(hp, "stay").select(*KEY, "medication").distinct().join(meds, "medication")
    names = names.select(*KEY, "drugName")
    top = top_per_group(names, KEY, [F.col("drugName")], limit, "_r")
    return top.select(*KEY, "drugName", _ord(F.col("drugName")))


def top_abnormal_labs_for_condition(g: Graph, params: DataFrame, limit: int = 5) -> DataFrame:
    """Top ``limit`` lab labels by abnormal results in admitted stays with a matching diagnosis; a
    result counts once per matching diagnosis of its stay."""
    weights = matching_diagnosis_stays(g, params).join(admitted_stays(g), "stay", "left_semi")
    weights = weights.groupBy(*KEY, "stay").agg(F.count(F.lit(1)).alias("w"))
    counts = weights.join(abnormal_by_stay_label(g, stays=weights), "stay").groupBy(*KEY, "label").agg(
        F.sum(F.col("w") * F.col("n")).cast("bigint").alias("abnormalCount"))
    top = top_per_group(counts, KEY, [F.col("abnormalCount").desc(), F.col("label")], limit, "_r")
    return top.select(*KEY, "label", "abnormalCount", _ord(F.col("_r")))


def top_abnormal_labs_all_categories(g: Graph, k: int = 5) -> DataFrame:
    """For every category title, its top ``k`` lab labels by abnormal results (path counts)."""
    cats = g.nodes["ICD_Category"].select(F.col("id").alias("category"), F.col("title").alias("category_title"))
    bc = g.edges["BELONGS_TO_CATEGORY"].select(F.col("src").alias("diagnosis"), F.col("dst").alias("category"))
    hd = g.edges["HAS_DIAGNOSIS"].select(F.col("src").alias("stay"), F.col("dst").alias("diagnosis"))
    diag_title = bc.join(cats, "category").select("diagnosis", "category_title")
    weights = (hd.join(admitted_stays(g), "stay", "left_semi").join(diag_title, "diagnosis")
               .groupBy("category_title", "stay").agg(F.count(F.lit(1)).alias("w")))
    counts = weights.join(abnormal_by_stay_label(g), "stay").groupBy("category_title", "label").agg(
        F.sum(F.col("w") * F.col("n")).cast("bigint").alias("abnormalCount"))
    top = top_per_group(counts, ["category_title"], [F.col("abnormalCount").desc(), F.col("label")], k, "rank")
    return top.select(F.col("category_title").alias("category"), F.col("rank").cast("int").alias("rank"),
                      "label", "abnormalCount")


def drug_cohort_profile(g: Graph, params: DataFrame) -> DataFrame:
    """Age, gender and diagnosis profile of admitted stays given a drug whose name contains the
    term (case-sensitive); always one row per request.

    Paths are prescription edge x diagnosis edge per stay, so the mean age weighs each stay by
    ``n_rx * n_dx``, computed from per-stay counts.
    """
    meds = g.nodes["Medication"].select(F.col("id").alias("medication"), "drugName")
    hits = contains_join(params.select(*KEY, "term"), "term", meds, "drugName", ignore_case=False)
    hp = g.edges["HAS_PRESCRIPTION"].select(F.col("src").alias("stay"), F.col("dst").alias("medication"))
    rx = hits.select(*KEY, "medication").join(hp, "medication").groupBy(*KEY, "stay").agg(
        F.count(F.lit(1)).alias("n_rx"))
    hd = g.edges["HAS_DIAGNOSIS"].select(F.col("src").alias("stay"), F.col("dst").alias("diagnosis"))
    stays_rx = rx.join(hd.select("stay").distinct(), "stay", "left_semi")
    dx_n = hd.join(stays_rx.select("stay").distinct(), "stay", "left_semi").groupBy("stay").agg(
        F.count(F.lit(1)).alias("n_dx"))
    people = g.nodes["Patient"].select(F.col("id").alias("patient"), "anchorAge", "gender")
    had = g.edges["HAD_ADMISSION"].select(F.col("src").alias("patient"), F.col("dst").alias("stay"))
    paths = stays_rx.join(dx_n, "stay").join(had, "stay").join(people, "patient")
    w = (F.col("n_rx") * F.col("n_dx")).cast("double")
    profile = paths.groupBy(*KEY).agg(
        F.try_divide(F.sum(F.col("anchorAge") * w), F.sum(F.when(F.col("anchorAge").isNotNull(), w))).alias(
            "averageAge"),
        F.sort_array(F.collect_set("gender")).alias("genders"))
    titles = g.nodes["Diagnosis"].select(F.col("id").alias("diagnosis"), "icdTitle")
    diag_titles = (paths.select(*KEY, "stay").distinct().join(hd, "stay").join(titles, "diagnosis")
                   .select(*KEY, "icdTitle").distinct().groupBy(*KEY)
                   .agg(F.sort_array(F.collect_list("icdTitle")).alias("commonDiagnoses")))
    empty = F.array().cast("array<string>")
    out = params.select(*KEY).join(profile, KEY, "left").join(diag_titles, KEY, "left")
    genders = F.coalesce("genders", empty)
    diags = F.coalesce("commonDiagnoses", empty)
    return out.select(*KEY, "averageAge", F.size(genders).cast("bigint").alias("genderCount"),
                      F.size(diags).cast("bigint").alias("diagnosisCount"), genders.alias("genders"),
                      diags.alias("commonDiagnoses"), _ord(F.lit(0)))


def age_by_primary_category(g: Graph, limit: int = 10) -> DataFrame:
    """Per category title of rank-1 diagnoses: mean age over stays and distinct patients; top
    ``limit`` by patients, ties by title."""
    hd = g.edges["HAS_DIAGNOSIS"].filter(F.col("seqNum") == 1).select(
        F.col("src").alias("stay"), F.col("dst").alias("diagnosis"))
    had = g.edges["HAD_ADMISSION"].select(F.col("src").alias("patient"), F.col("dst").alias("stay"))
    people = g.nodes["Patient"].select(F.col("id").alias("patient"), "anchorAge")
    bc = g.edges["BELONGS_TO_CATEGORY"].select(F.col("src").alias("diagnosis"), F.col("dst").alias("category"))
    cats = g.nodes["ICD_Category"].select(F.col("id").alias("category"), "title")
    paths = hd.join(had, "stay").join(people, "patient").join(bc, "diagnosis").join(cats, "category")
    out = paths.groupBy(F.col("title").alias("diagnosisCategory")).agg(
        F.avg("anchorAge").alias("averageAge"), F.count_distinct("patient").alias("patientCount"))
    return out.orderBy(F.col("patientCount").desc(), F.col("diagnosisCategory")).limit(limit)


def top_categories(g: Graph, limit: int = 10) -> DataFrame:
    """Category titles with the most Diagnosis nodes (codes, not occurrences)."""
    bc = g.edges["BELONGS_TO_CATEGORY"].select(F.col("dst").alias("category"))
    cats = g.nodes["ICD_Category"].select(F.col("id").alias("category"), "title")
    out = bc.join(cats, "category").groupBy(F.col("title").alias("category")).agg(
        F.count(F.lit(1)).alias("diag_count"))
    return out.orderBy(F.col("diag_count").desc(), F.col("category")).limit(limit)


def most_common_diagnoses(g: Graph, limit: int = 10) -> DataFrame:
    """Diagnoses ranked by the number of stays coding them, ties by id."""
    stays = g.edges["HAS_DIAGNOSIS"].groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("stays"))
    out = stays.join(g.nodes["Diagnosis"], "id").select("id", "icdCode", "icdVersion", "icdTitle", "stays")
    return out.orderBy(F.col("stays").desc(), F.col("id")).limit(limit)


def patient_diagnosis_paths(g: Graph, limit: int = 5) -> DataFrame:
    """The first ``limit`` (patient, code, title) triples along stays, in ascending order."""
    had = g.edges["HAD_ADMISSION"].select(F.col("src").alias("patient"), F.col("dst").alias("stay"))
    hd = g.edges["HAS_DIAGNOSIS"].select(F.col("src").alias("stay"), F.col("dst").alias("diagnosis"))
    diag = g.nodes["Diagnosis"].select(F.col("id").alias("diagnosis"), F.col("icdCode").alias("icd"),
                                       F.col("icdTitle").alias("diagnosis_title"))
    out = had.join(hd, "stay").join(diag, "diagnosis").select(
        "patient", "icd", F.col("diagnosis_title").alias("diagnosis"))
    return out.orderBy("patient", "icd", "diagnosis").limit(limit)


def search_conditions(g: Graph, params: DataFrame) -> DataFrame:
    """Diagnosis and category nodes whose lower-cased title contains each lower-cased term."""
    titles = (g.nodes["Diagnosis"].select(F.col("id").alias("node_id"), F.lit("Diagnosis").alias("label"),
                                          F.col("icdTitle").alias("title"))
              .unionByName(g.nodes["ICD_Category"].select(F.col("id").alias("node_id"),
                                                          F.lit("ICD_Category").alias("label"), "title")))
    hits = contains_join(params.select(*KEY, "term"), "term", titles, "title")
    out = hits.select(*KEY, "node_id", "label", "title", F.col("_s").startswith(F.col("_t")).alias("starts"))
    return out.select(*out.columns, _ord(F.col("node_id"), F.col("label"), F.col("title"), F.col("starts")))


# ---------------------------------------------------------------- one question, or a table of them

# Row order of the questions without parameters: (column, descending).
ORDERS: dict[str, list[tuple[str, bool]]] = {
    "age_by_primary_category": [("patientCount", True), ("diagnosisCategory", False)],
    "top_categories": [("diag_count", True), ("category", False)],
    "most_common_diagnoses": [("stays", True), ("id", False)],
}


# Rows that a question returns unless its request says otherwise.
OWN_LIMITS = {"patient_diagnoses": 20, "drugs_for_condition": 20, "top_abnormal_labs_for_condition": 5,
              "age_by_primary_category": 10, "top_categories": 10, "most_common_diagnoses": 10}


def _without_params(fn: Callable[[Graph], DataFrame]) -> Callable[[Graph, DataFrame], DataFrame]:
    """Lift a question without parameters to a table of requests: every request gets every row.

    The answer is already cut to its ``limit`` rows, so one task can number it. It joins the requests
    on a constant key; Spark broadcasts it if it is small.
    """
    def batched(g: Graph, params: DataFrame, limit: int = OWN_LIMITS[fn.__name__]) -> DataFrame:
        ans = fn(g, limit)
        cols = ans.columns
        ranked = ans.withColumn("_ord", F.struct(F.row_number().over(Window.orderBy(*[
            F.col(c).desc() if desc else F.col(c) for c, desc in ORDERS[fn.__name__]]))))
        joined = params.select(*KEY, F.lit(1).alias("_k")).join(ranked.withColumn("_k", F.lit(1)), "_k")
        return joined.select(*KEY, *cols, "_ord")
    batched.__name__ = fn.__name__
    return batched


# Question kinds a request may name, each a function of (graph, parameter table).
BATCHED: dict[str, Callable[[Graph, DataFrame], DataFrame]] = {
    "admission_count": admission_count,
    "outlier_lab_count": outlier_lab_count,
    "flagged_lab_count": flagged_lab_count,
    "admission_diagnoses": admission_diagnoses,
    "patient_diagnoses": patient_diagnoses,
    "patient_medications": patient_medications,
    "patient_summary": patient_summary,
    "formulary_drugs_for_condition": formulary_drugs_for_condition,
    "drugs_for_condition": drugs_for_condition,
    "top_abnormal_labs_for_condition": top_abnormal_labs_for_condition,
    "drug_cohort_profile": drug_cohort_profile,
    "search_conditions": search_conditions,
    "age_by_primary_category": _without_params(age_by_primary_category),
    "top_categories": _without_params(top_categories),
    "most_common_diagnoses": _without_params(most_common_diagnoses),
}


def one_request(spark: SparkSession, subject_id=None, hadm_id=None, term=None) -> DataFrame:
    """A one-row parameter table."""
    return spark.createDataFrame([("q", 1, subject_id, hadm_id, term)], PARAMS_SCHEMA)


def ask(g: Graph, spark: SparkSession, fn: Callable[[Graph, DataFrame], DataFrame], **params) -> DataFrame:
    """Answer one question: run its batched plan on a one-row request table, in its own order.

    A question about one patient reads only the part of the edge tables that holds the patient.
    """
    if params.get("subject_id") is not None:
        g = g.of_patient(params["subject_id"])
    out = fn(g, one_request(spark, **params))
    return out.orderBy("_ord").drop(*KEY, "_ord")


# ---------------------------------------------------------------- reference SQL (DuckDB), default parameters

def _graph_sql(select: str) -> str:
    from caregraph.plans.graph import graph_sql
    return graph_sql(select)


_STAYS_OF_DEFAULT = f"(SELECT dst FROM had_admission_edges WHERE src = 'p_{DEFAULT_SUBJECT}')"

ADMISSION_COUNT_SQL = _graph_sql(f"""
SELECT src AS patient, count(*) AS admission_count FROM had_admission_edges
WHERE src = 'p_{DEFAULT_SUBJECT}' GROUP BY src""")

OUTLIER_LAB_COUNT_SQL = _graph_sql(f"""
SELECT 'p_{DEFAULT_SUBJECT}' AS patient, count(*) AS abnormal_count FROM has_lab_result_edges
WHERE outlier AND src IN {_STAYS_OF_DEFAULT} HAVING count(*) > 0""")

FLAGGED_LAB_COUNT_SQL = _graph_sql(f"""
SELECT count(*) AS abnormalLabResults FROM has_lab_result_edges
WHERE flag = 'abnormal' AND src IN {_STAYS_OF_DEFAULT}""")

ADMISSION_DIAGNOSES_SQL = _graph_sql(f"""
SELECT d.icdTitle FROM has_diagnosis_edges e JOIN diagnosis_nodes d ON d.id = e.dst
WHERE e.src = (SELECT 'a_' || min(a.hadmId) FROM admission_nodes a WHERE a.id IN {_STAYS_OF_DEFAULT})
ORDER BY d.icdTitle""")

PATIENT_DIAGNOSES_SQL = _graph_sql(f"""
SELECT d.icdTitle FROM has_diagnosis_edges e JOIN diagnosis_nodes d ON d.id = e.dst
WHERE e.src IN {_STAYS_OF_DEFAULT} ORDER BY d.icdTitle LIMIT 20""")

PATIENT_MEDICATIONS_SQL = _graph_sql(f"""
SELECT DISTINCT m.drugName FROM has_prescription_edges e JOIN medication_nodes m ON m.id = e.dst
WHERE e.src IN {_STAYS_OF_DEFAULT} AND NOT starts_with(lower(m.drugName), '*nf') ORDER BY 1""")

PATIENT_SUMMARY_SQL = _graph_sql(f"""
SELECT (SELECT count(DISTINCT dst) FROM had_admission_edges WHERE src = 'p_{DEFAULT_SUBJECT}') AS total_admissions,
       (SELECT count(DISTINCT dst) FROM has_diagnosis_edges WHERE src IN {_STAYS_OF_DEFAULT}) AS total_diagnoses,
       (SELECT count(DISTINCT dst) FROM has_prescription_edges WHERE src IN {_STAYS_OF_DEFAULT})
         AS total_medications""")

PATIENT_SUMMARY_ALL_SQL = _graph_sql("""
SELECT p.subjectId AS subject_id,
       (SELECT count(DISTINCT h.dst) FROM had_admission_edges h WHERE h.src = p.id) AS total_admissions,
       (SELECT count(DISTINCT e.dst) FROM had_admission_edges h JOIN has_diagnosis_edges e ON e.src = h.dst
        WHERE h.src = p.id) AS total_diagnoses,
       (SELECT count(DISTINCT e.dst) FROM had_admission_edges h JOIN has_prescription_edges e ON e.src = h.dst
        WHERE h.src = p.id) AS total_medications
FROM patient_nodes p""")


def _condition_stays_sql(term: str) -> str:
    return f"""(SELECT hd.src FROM has_diagnosis_edges hd
      JOIN belongs_to_category_edges bc ON bc.src = hd.dst JOIN category_nodes c ON c.id = bc.dst
      WHERE contains(lower(c.title), lower('{term}')))"""


FORMULARY_DRUGS_FOR_CONDITION_SQL = _graph_sql(f"""
SELECT DISTINCT m.drugName AS medication FROM has_prescription_edges e JOIN medication_nodes m ON m.id = e.dst
WHERE e.src IN {_condition_stays_sql('heart failure')} AND NOT starts_with(lower(m.drugName), '*nf')
ORDER BY 1""")

DRUGS_FOR_CONDITION_SQL = _graph_sql(f"""
SELECT DISTINCT m.drugName FROM has_prescription_edges e JOIN medication_nodes m ON m.id = e.dst
WHERE e.src IN {_condition_stays_sql('angina')} AND e.src IN (SELECT dst FROM had_admission_edges)
ORDER BY 1 LIMIT 20""")

# The plain path join, without per-stay weights: one row per (diagnosis path, abnormal result).
TOP_ABNORMAL_LABS_FOR_CONDITION_SQL = _graph_sql("""
SELECT l.label, count(*) AS abnormalCount
FROM had_admission_edges h
JOIN has_diagnosis_edges hd ON hd.src = h.dst
JOIN belongs_to_category_edges bc ON bc.src = hd.dst
JOIN category_nodes c ON c.id = bc.dst AND contains(lower(c.title), lower('heart failure'))
JOIN has_lab_result_edges r ON r.src = h.dst AND r.flag = 'abnormal'
JOIN labtest_nodes l ON l.id = r.dst
GROUP BY l.label ORDER BY abnormalCount DESC, l.label LIMIT 5""")

TOP_ABNORMAL_LABS_ALL_CATEGORIES_SQL = _graph_sql("""
SELECT category, rank, label, abnormalCount FROM (
  SELECT c.title AS category, l.label, count(*) AS abnormalCount,
         row_number() OVER (PARTITION BY c.title ORDER BY count(*) DESC, l.label) AS rank
  FROM had_admission_edges h
  JOIN has_diagnosis_edges hd ON hd.src = h.dst
  JOIN belongs_to_category_edges bc ON bc.src = hd.dst
  JOIN category_nodes c ON c.id = bc.dst
  JOIN has_lab_result_edges r ON r.src = h.dst AND r.flag = 'abnormal'
  JOIN labtest_nodes l ON l.id = r.dst
  GROUP BY c.title, l.label) WHERE rank <= 5""")

# The plain path join of prescription x diagnosis paths.
DRUG_COHORT_PROFILE_SQL = _graph_sql(""",
paths AS (
  SELECT p.anchorAge, p.gender, d.icdTitle
  FROM had_admission_edges h JOIN patient_nodes p ON p.id = h.src
  JOIN has_prescription_edges rx ON rx.src = h.dst JOIN medication_nodes m ON m.id = rx.dst
  JOIN has_diagnosis_edges hd ON hd.src = h.dst JOIN diagnosis_nodes d ON d.id = hd.dst
  WHERE contains(m.drugName, 'Aspirin'))
SELECT avg(anchorAge) AS averageAge, count(DISTINCT gender) AS genderCount,
       count(DISTINCT icdTitle) AS diagnosisCount,
       coalesce(list_sort(list_distinct(list(gender))), []) AS genders,
       coalesce(list_sort(list_distinct(list(icdTitle))), []) AS commonDiagnoses
FROM paths""")

AGE_BY_PRIMARY_CATEGORY_SQL = _graph_sql("""
SELECT c.title AS diagnosisCategory, avg(p.anchorAge) AS averageAge, count(DISTINCT p.id) AS patientCount
FROM had_admission_edges h JOIN patient_nodes p ON p.id = h.src
JOIN has_diagnosis_edges hd ON hd.src = h.dst AND hd.seqNum = 1
JOIN belongs_to_category_edges bc ON bc.src = hd.dst JOIN category_nodes c ON c.id = bc.dst
GROUP BY c.title ORDER BY patientCount DESC, diagnosisCategory LIMIT 10""")

TOP_CATEGORIES_SQL = _graph_sql("""
SELECT c.title AS category, count(*) AS diag_count
FROM belongs_to_category_edges bc JOIN category_nodes c ON c.id = bc.dst
GROUP BY c.title ORDER BY diag_count DESC, category LIMIT 10""")

MOST_COMMON_DIAGNOSES_SQL = _graph_sql("""
SELECT d.id, d.icdCode, d.icdVersion, d.icdTitle, count(*) AS stays
FROM has_diagnosis_edges e JOIN diagnosis_nodes d ON d.id = e.dst
GROUP BY ALL ORDER BY stays DESC, d.id LIMIT 10""")

PATIENT_DIAGNOSIS_PATHS_SQL = _graph_sql("""
SELECT h.src AS patient, d.icdCode AS icd, d.icdTitle AS diagnosis
FROM had_admission_edges h JOIN has_diagnosis_edges e ON e.src = h.dst JOIN diagnosis_nodes d ON d.id = e.dst
ORDER BY 1, 2, 3 LIMIT 5""")

SEARCH_CONDITIONS_SQL = _graph_sql(""",
terms AS (SELECT DISTINCT ON (request_id, part_no) request_id, part_no, term FROM requests
               WHERE kind = 'search_conditions'),
titles AS (SELECT id AS node_id, 'Diagnosis' AS label, icdTitle AS title FROM diagnosis_nodes
           UNION ALL SELECT id, 'ICD_Category', title FROM category_nodes)
SELECT t.request_id, t.part_no, s.node_id, s.label, s.title, starts_with(lower(s.title), lower(t.term)) AS starts
FROM terms t JOIN titles s ON contains(lower(s.title), lower(t.term))""")


def abnormal_rate_by_lab(g: Graph) -> DataFrame:
    """Per lab label: results, results flagged abnormal, results outside the range rule, their
    shares, and how often the flag and the range rule disagree. Items sharing a label merge.

    One pass over the lab edges with a broadcast of the (dictionary-sized) label table and a
    partial aggregation per task, so the work grows with the lab edges only.
    """
    labs = g.edges["HAS_LAB_RESULT"].select(F.col("dst").alias("labtest"), "flag", "outlier")
    flagged = F.col("flag") == "abnormal"
    out = labs.join(lab_labels(g), "labtest").groupBy("label").agg(
        F.count(F.lit(1)).alias("results"), F.count_if(flagged).alias("flagged"),
        F.count_if(F.col("outlier")).alias("outliers"),
        F.count_if(flagged != F.col("outlier")).alias("disagreements"))
    return out.select("label", "results", "flagged", "outliers",
                      (F.col("flagged") * 100.0 / F.col("results")).alias("flagged_pct"),
                      (F.col("outliers") * 100.0 / F.col("results")).alias("outlier_pct"), "disagreements")


ABNORMAL_RATE_BY_LAB_SQL = _graph_sql("""
SELECT l.label, count(*) AS results, count(*) FILTER (WHERE r.flag = 'abnormal') AS flagged,
       count(*) FILTER (WHERE r.outlier) AS outliers,
       count(*) FILTER (WHERE r.flag = 'abnormal') * 100.0 / count(*) AS flagged_pct,
       count(*) FILTER (WHERE r.outlier) * 100.0 / count(*) AS outlier_pct,
       count(*) FILTER (WHERE (r.flag = 'abnormal') <> r.outlier) AS disagreements
FROM has_lab_result_edges r JOIN labtest_nodes l ON l.id = r.dst GROUP BY l.label""")
