"""The clinical property graph as DataFrames: six node tables and five edge tables.

```
Patient -HAD_ADMISSION-> Admission -HAS_DIAGNOSIS----> Diagnosis -BELONGS_TO_CATEGORY-> ICD_Category
                                   -HAS_LAB_RESULT---> LabTest
                                   -HAS_PRESCRIPTION-> Medication
```

Nodes are ``(id, ...properties)``; edges are ``(edge_id, src, dst, ...properties)``. Edges whose
start or end node does not exist are dropped (and reported by ``resolve_endpoints``).
HAD_ADMISSION, HAS_DIAGNOSIS and BELONGS_TO_CATEGORY hold one edge per node pair, the last source
row winning; lab results and prescriptions keep one edge per source row.

Joins between fact rows and nodes are equi-joins on the numeric source keys; the two code
dictionaries have a fixed size and are broadcast, everything else is left to adaptive execution,
which broadcasts a side only when its measured size is below the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.functions.text import prefixed_id
from caregraph.operators.rows import keep_last, number_in_order
from caregraph.sources.tables import TablesOnDemand

NODE_LABELS = ("Patient", "Admission", "Diagnosis", "LabTest", "Medication", "ICD_Category")
EDGE_TYPES = ("HAD_ADMISSION", "HAS_DIAGNOSIS", "HAS_LAB_RESULT", "HAS_PRESCRIPTION", "BELONGS_TO_CATEGORY")


@dataclass
class Graph:
    nodes: Mapping[str, DataFrame] = field(default_factory=dict)
    edges: Mapping[str, DataFrame] = field(default_factory=dict)
    #: Edge tables stored in parts by patient: the same edges with their ``part``.
    parted: dict[str, DataFrame] = field(default_factory=dict)
    parts: int = 1

    def of_patient(self, subject_id: int) -> Graph:
        """The graph for questions about one patient: edge tables in parts shrink to the part of that patient."""
        mine = patient_part(prefixed_id("p_", F.lit(subject_id)), self.parts)

        def edges(name: str) -> DataFrame:
            whole = self.edges[name]
            return self.parted[name].filter(F.col("part") == mine).drop("part") if name in self.parted else whole

        return Graph(self.nodes, TablesOnDemand(EDGE_TYPES, edges))

    def register(self, prefix: str = "") -> Graph:
        """Expose every node and edge table as a temporary view for ad hoc SQL."""
        for name, df in {**self.nodes, **self.edges}.items():
            df.createOrReplaceTempView(prefix + name)
        return self


def patient_part(patient: F.Column | str, parts: int) -> F.Column:
    """The part that holds a patient's edges, by the hash of the patient's node id."""
    return F.pmod(F.xxhash64(patient), F.lit(parts)).cast("int")


def with_patient_part(name: str, edges: DataFrame, had_admission: DataFrame, parts: int) -> DataFrame:
    """Edges of patients or their stays with the ``part`` of the patient; stays without one share a part."""
    if name == "HAD_ADMISSION":
        return edges.withColumn("part", patient_part("src", parts))
    owners = had_admission.select(F.col("dst").alias("_stay"), F.col("src").alias("_patient"))
    return edges.join(owners, edges["src"] == owners["_stay"], "left").withColumn("part", patient_part("_patient", parts)).drop("_stay", "_patient")


def _edge_id(edge_type: str, *extra: str) -> F.Column:
    parts = [F.lit(edge_type), F.col("src"), F.col("dst")] + [F.col(e).cast("string") for e in extra]
    return F.concat_ws(":", *parts)


def category_prefix(code: str = "icdCode") -> F.Column:
    """First three characters of a code (the whole code when shorter)."""
    return F.substring(F.col(code), 1, 3)


# ---------------------------------------------------------------- nodes

def patient_nodes(patients: DataFrame) -> DataFrame:
    return patients.select(
        prefixed_id("p_", "subject_id").alias("id"), F.col("subject_id").alias("subjectId"),
        "gender", F.col("anchor_age").alias("anchorAge"), F.col("anchor_year").alias("anchorYear"))


def admission_nodes(admissions: DataFrame) -> DataFrame:
    return admissions.select(
        prefixed_id("a_", "hadm_id").alias("id"), F.col("hadm_id").alias("hadmId"),
        F.col("admission_type").alias("admissionType"), F.col("admittime").alias("admitTime"),
        F.col("dischtime").alias("dischargeTime"), "insurance", "language",
        F.col("marital_status").alias("maritalStatus"), "race")


def dictionary_titles(d_icd: DataFrame) -> DataFrame:
    """One title per (code, version): the dictionary row with the smallest ``_row``."""
    return d_icd.groupBy("icd_code", "icd_version").agg(F.min_by("long_title", "_row").alias("title"))


def diagnosis_nodes(diagnoses: DataFrame, d_icd: DataFrame) -> DataFrame:
    """Distinct observed (code, version), titled from the dictionary or ``Unknown``."""
    observed = diagnoses.filter(F.col("icd_code").isNotNull()).select("icd_code", "icd_version").distinct()
    titled = observed.join(F.broadcast(dictionary_titles(d_icd)), ["icd_code", "icd_version"], "left")
    return titled.select(
        prefixed_id("d_", "icd_code", "icd_version").alias("id"), F.col("icd_code").alias("icdCode"),
        F.col("icd_version").alias("icdVersion"), F.coalesce("title", F.lit("Unknown")).alias("icdTitle"))


def labtest_nodes(d_labitems: DataFrame) -> DataFrame:
    return d_labitems.select(
        prefixed_id("lt_", "itemid").alias("id"), F.col("itemid").alias("itemId"), "label", "fluid", "category")


def medication_nodes(prescriptions: DataFrame) -> DataFrame:
    """Distinct drug names (case-sensitive) in code-point order, numbered from 0."""
    names = prescriptions.select(F.col("drug").alias("drugName")).distinct()
    numbered = number_in_order(names, "drugName", "_n")
    return numbered.select(prefixed_id("med_", "_n").alias("id"), "drugName")


def category_titles(d_icd: DataFrame) -> DataFrame:
    """Title of every (prefix, version) that a dictionary code starts with, for prefixes of 1 to 3
    characters: the exact entry if there is one (smallest ``_row``), else the row with the smallest
    ``_row`` among codes that start with the prefix."""
    k = F.explode(F.sequence(F.lit(1), F.least(F.length("icd_code"), F.lit(3)))).alias("k")
    expanded = d_icd.filter(F.length("icd_code") > 0).select("icd_code", "icd_version", "long_title", "_row", k)
    expanded = expanded.select(
        F.substring(F.col("icd_code"), F.lit(1), F.col("k")).alias("code"), "icd_version", "long_title", "_row",
        (F.length("icd_code") != F.col("k")).alias("not_exact"))
    return expanded.groupBy("code", "icd_version").agg(
        F.min_by("long_title", F.struct("not_exact", "_row")).alias("title"))


def category_nodes(diagnosis: DataFrame, d_icd: DataFrame) -> DataFrame:
    cats = diagnosis.select(category_prefix().alias("code"), F.col("icdVersion").alias("icd_version")).distinct()
    titled = cats.join(F.broadcast(category_titles(d_icd)), ["code", "icd_version"], "left")
    return titled.select(
        prefixed_id("icd_", "code", F.concat(F.lit("v"), F.col("icd_version").cast("string"))).alias("id"),
        "code", F.col("icd_version").alias("icdVersion"), F.coalesce("title", F.lit("Unknown")).alias("title"))


# ---------------------------------------------------------------- candidate edges (before endpoint checks)

def had_admission_candidates(admissions: DataFrame) -> DataFrame:
    return admissions.select(
        prefixed_id("p_", "subject_id").alias("src"), prefixed_id("a_", "hadm_id").alias("dst"), "_row")


def has_diagnosis_candidates(diagnoses: DataFrame) -> DataFrame:
    return diagnoses.filter(F.col("icd_code").isNotNull()).select(
        prefixed_id("a_", "hadm_id").alias("src"), prefixed_id("d_", "icd_code", "icd_version").alias("dst"),
        F.col("seq_num").alias("seqNum"), "_row")


def has_lab_result_candidates(labevents: DataFrame) -> DataFrame:
    return labevents.select(
        prefixed_id("a_", "hadm_id").alias("src"), prefixed_id("lt_", "itemid").alias("dst"),
        F.col("valuenum").alias("value"), "flag", F.col("charttime").alias("chartTime"),
        F.col("ref_range_lower").alias("refRangeLower"), F.col("ref_range_upper").alias("refRangeUpper"),
        "valueuom", F.col("valuenum_outlier").alias("outlier"), "_row")


def has_prescription_candidates(prescriptions: DataFrame, medications: DataFrame) -> DataFrame:
    """One candidate per drug order; the Medication id is looked up by exact drug name.

    The name lookup has one row per distinct drug name; adaptive execution broadcasts it when
    its measured size allows and falls back to a shuffle join otherwise.
    """
    orders = prescriptions.join(medications.select(F.col("drugName").alias("drug"), F.col("id").alias("dst")),
                                "drug", "left")
    return orders.select(
        prefixed_id("a_", "hadm_id").alias("src"), "dst", F.col("drug_type").alias("drugType"),
        F.col("dose_val_rx").alias("doseVal"), F.col("dose_unit_rx").alias("doseUnit"), "route",
        F.col("starttime").alias("startTime"), F.col("stoptime").alias("stopTime"), "_row")


def belongs_to_category_candidates(diagnosis: DataFrame) -> DataFrame:
    return diagnosis.select(
        F.col("id").alias("src"),
        prefixed_id("icd_", category_prefix(), F.concat(F.lit("v"), F.col("icdVersion").cast("string"))).alias("dst"))


# ---------------------------------------------------------------- endpoint resolution and merging

def resolve_endpoints(candidates: DataFrame, src_nodes: DataFrame, dst_nodes: DataFrame) -> DataFrame:
    """Keep candidates whose both ends exist (two semi-joins on the node ids)."""
    kept = candidates.join(src_nodes.select(F.col("id").alias("src")), "src", "left_semi")
    return kept.join(dst_nodes.select(F.col("id").alias("dst")), "dst", "left_semi")


def rejected_endpoints(candidates: DataFrame, src_nodes: DataFrame, dst_nodes: DataFrame, edge_type: str) -> DataFrame:
    """Candidates with a missing end: ``type, row, src, dst, missing`` ('src', 'dst' or 'both')."""
    s = src_nodes.select(F.col("id").alias("src"), F.lit(True).alias("_s"))
    d = dst_nodes.select(F.col("id").alias("dst"), F.lit(True).alias("_d"))
    marked = candidates.select("src", "dst", "_row").join(s, "src", "left").join(d, "dst", "left")
    missing = (F.when(F.col("_s").isNull() & F.col("_d").isNull(), "both")
               .when(F.col("_s").isNull(), "src").when(F.col("_d").isNull(), "dst"))
    return marked.select(F.lit(edge_type).alias("type"), F.col("_row").alias("row"), "src", "dst",
                         missing.alias("missing")).filter(F.col("missing").isNotNull())


def merge_edges(candidates: DataFrame, props: list[str]) -> DataFrame:
    """One edge per (src, dst); the properties of the candidate with the largest ``_row`` win."""
    return keep_last(candidates.select("src", "dst", *props, "_row"), ["src", "dst"]).drop("_row")


def _had_admission(cleaned: Mapping[str, DataFrame], g: Graph) -> DataFrame:
    kept = resolve_endpoints(had_admission_candidates(cleaned["admissions"]), g.nodes["Patient"], g.nodes["Admission"])
    return merge_edges(kept, []).select(_edge_id("HAD_ADMISSION").alias("edge_id"), "src", "dst")


def _has_diagnosis(cleaned: Mapping[str, DataFrame], g: Graph) -> DataFrame:
    kept = resolve_endpoints(has_diagnosis_candidates(cleaned["diagnoses_icd"]), g.nodes["Admission"], g.nodes["Diagnosis"])
    return merge_edges(kept, ["seqNum"]).select(_edge_id("HAS_DIAGNOSIS").alias("edge_id"), "src", "dst", "seqNum")


def _has_lab_result(cleaned: Mapping[str, DataFrame], g: Graph) -> DataFrame:
    kept = resolve_endpoints(has_lab_result_candidates(cleaned["labevents"]), g.nodes["Admission"], g.nodes["LabTest"])
    return kept.select(_edge_id("HAS_LAB_RESULT", "_row").alias("edge_id"), "src", "dst", "value", "flag", "chartTime",
                       "refRangeLower", "refRangeUpper", "valueuom", "outlier")


def _has_prescription(cleaned: Mapping[str, DataFrame], g: Graph) -> DataFrame:
    kept = resolve_endpoints(has_prescription_candidates(cleaned["prescriptions"], g.nodes["Medication"]),
                             g.nodes["Admission"], g.nodes["Medication"])
    return kept.select(_edge_id("HAS_PRESCRIPTION", "_row").alias("edge_id"), "src", "dst", "drugType", "doseVal",
                       "doseUnit", "route", "startTime", "stopTime")


def _belongs_to_category(cleaned: Mapping[str, DataFrame], g: Graph) -> DataFrame:
    pairs = belongs_to_category_candidates(g.nodes["Diagnosis"]).distinct()
    return pairs.select(_edge_id("BELONGS_TO_CATEGORY").alias("edge_id"), "src", "dst")


#: Per graph table: the raw tables it depends on, and how it is built from the cleaned tables and other graph tables.
BUILDERS = {
    "Patient": (["patients"], lambda c, g: patient_nodes(c["patients"])),
    "Admission": (["admissions"], lambda c, g: admission_nodes(c["admissions"])),
    "Diagnosis": (["diagnoses_icd", "d_icd_diagnoses"], lambda c, g: diagnosis_nodes(c["diagnoses_icd"], c["d_icd_diagnoses"])),
    "LabTest": (["d_labitems"], lambda c, g: labtest_nodes(c["d_labitems"])),
    "Medication": (["prescriptions"], lambda c, g: medication_nodes(c["prescriptions"])),
    "ICD_Category": (["diagnoses_icd", "d_icd_diagnoses"], lambda c, g: category_nodes(g.nodes["Diagnosis"], c["d_icd_diagnoses"])),
    "HAD_ADMISSION": (["patients", "admissions"], _had_admission),
    "HAS_DIAGNOSIS": (["admissions", "diagnoses_icd", "d_icd_diagnoses"], _has_diagnosis),
    "HAS_LAB_RESULT": (["admissions", "labevents", "d_labitems"], _has_lab_result),
    "HAS_PRESCRIPTION": (["admissions", "prescriptions"], _has_prescription),
    "BELONGS_TO_CATEGORY": (["diagnoses_icd", "d_icd_diagnoses"], _belongs_to_category),
}


def build_graph(cleaned: Mapping[str, DataFrame], store: Callable[[str, Callable[[], DataFrame]], DataFrame] | None = None) -> Graph:
    """The graph of the cleaned tables. A table is built when it is first asked for, with those it refers to.

    ``store(name, build)`` may save what ``build()`` returns, or return a copy saved before; tables
    that refer to it then start from the copy.
    """
    g = Graph()

    def table(name: str) -> DataFrame:
        def build() -> DataFrame:
            return BUILDERS[name][1](cleaned, g)
        return store(name, build) if store else build()

    g.nodes, g.edges = TablesOnDemand(NODE_LABELS, table), TablesOnDemand(EDGE_TYPES, table)
    return g


def edge_candidates(cleaned: Mapping[str, DataFrame], g: Graph) -> Mapping[str, tuple[DataFrame, DataFrame, DataFrame]]:
    """Per edge type with an existence check: (candidates, start nodes, end nodes), made when first used."""
    make = {
        "HAD_ADMISSION": lambda: (had_admission_candidates(cleaned["admissions"]), g.nodes["Patient"], g.nodes["Admission"]),
        "HAS_DIAGNOSIS": lambda: (has_diagnosis_candidates(cleaned["diagnoses_icd"]), g.nodes["Admission"], g.nodes["Diagnosis"]),
        "HAS_LAB_RESULT": lambda: (has_lab_result_candidates(cleaned["labevents"]), g.nodes["Admission"], g.nodes["LabTest"]),
        "HAS_PRESCRIPTION": lambda: (has_prescription_candidates(cleaned["prescriptions"], g.nodes["Medication"]),
                                     g.nodes["Admission"], g.nodes["Medication"]),
    }
    return TablesOnDemand(make, lambda name: make[name]())


# File names and id column headers of the bulk-import layout.
NODE_FILES = {
    "Patient": ("patients", "patientId"),
    "Admission": ("admissions", "admissionId"),
    "Diagnosis": ("diagnoses", "diagnosisId"),
    "LabTest": ("labtests", "labTestId"),
    "Medication": ("medications", "medicationId"),
    "ICD_Category": ("icd_categories", "categoryId"),
}
EDGE_FILES = {
    "HAD_ADMISSION": "had_admission",
    "HAS_DIAGNOSIS": "has_diagnosis",
    "HAS_LAB_RESULT": "has_lab_result",
    "HAS_PRESCRIPTION": "has_prescription",
    "BELONGS_TO_CATEGORY": "belongs_to_category",
}


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The graph tables as common table expressions over the cleaned tables (see cleaning.py).
GRAPH_TABLES_SQL = """
patient_nodes AS (
  SELECT 'p_' || subject_id AS id, subject_id AS subjectId, gender, anchor_age AS anchorAge,
         anchor_year AS anchorYear FROM c_patients),
admission_nodes AS (
  SELECT 'a_' || hadm_id AS id, hadm_id AS hadmId, admission_type AS admissionType, admittime AS admitTime,
         dischtime AS dischargeTime, insurance, language, marital_status AS maritalStatus, race FROM c_admissions),
dict_titles AS (SELECT icd_code, icd_version, arg_min(long_title, _row) AS title FROM c_d_icd GROUP BY ALL),
diagnosis_nodes AS (
  SELECT 'd_' || o.icd_code || '_' || o.icd_version AS id, o.icd_code AS icdCode, o.icd_version AS icdVersion,
         coalesce(t.title, 'Unknown') AS icdTitle
  FROM (SELECT DISTINCT icd_code, icd_version FROM c_diagnoses WHERE icd_code IS NOT NULL) o
  LEFT JOIN dict_titles t USING (icd_code, icd_version)),
labtest_nodes AS (SELECT 'lt_' || itemid AS id, itemid AS itemId, label, fluid, category FROM c_d_lab),
medication_nodes AS (
  SELECT 'med_' || (row_number() OVER (ORDER BY drugName) - 1) AS id, drugName
  FROM (SELECT DISTINCT drug AS drugName FROM c_prescriptions)),
cats AS (SELECT DISTINCT substr(icdCode, 1, 3) AS code, icdVersion FROM diagnosis_nodes),
category_nodes AS (
  SELECT 'icd_' || c.code || '_v' || c.icdVersion AS id, c.code, c.icdVersion,
         coalesce((SELECT arg_min(d.long_title, d._row) FROM c_d_icd d
                   WHERE d.icd_version = c.icdVersion AND d.icd_code = c.code),
                  (SELECT arg_min(d.long_title, d._row) FROM c_d_icd d
                   WHERE d.icd_version = c.icdVersion AND starts_with(d.icd_code, c.code)),
                  'Unknown') AS title
  FROM cats c),
had_admission_edges AS (
  SELECT DISTINCT 'HAD_ADMISSION:' || src || ':' || dst AS edge_id, src, dst
  FROM (SELECT 'p_' || subject_id AS src, 'a_' || hadm_id AS dst FROM c_admissions)
  WHERE src IN (SELECT id FROM patient_nodes) AND dst IN (SELECT id FROM admission_nodes)),
has_diagnosis_edges AS (
  SELECT 'HAS_DIAGNOSIS:' || src || ':' || dst AS edge_id, src, dst, arg_max(seq_num, _row) AS seqNum
  FROM (SELECT 'a_' || hadm_id AS src, 'd_' || icd_code || '_' || icd_version AS dst, seq_num, _row
        FROM c_diagnoses WHERE icd_code IS NOT NULL)
  WHERE src IN (SELECT id FROM admission_nodes) GROUP BY src, dst),
has_lab_result_edges AS (
  SELECT 'HAS_LAB_RESULT:' || src || ':' || dst || ':' || _row AS edge_id, src, dst, valuenum AS value, flag,
         charttime AS chartTime, ref_range_lower AS refRangeLower, ref_range_upper AS refRangeUpper, valueuom,
         valuenum_outlier AS outlier
  FROM (SELECT 'a_' || hadm_id AS src, 'lt_' || itemid AS dst, * FROM c_labevents)
  WHERE src IN (SELECT id FROM admission_nodes) AND dst IN (SELECT id FROM labtest_nodes)),
has_prescription_edges AS (
  SELECT 'HAS_PRESCRIPTION:' || src || ':' || dst || ':' || _row AS edge_id, src, dst, drug_type AS drugType,
         dose_val_rx AS doseVal, dose_unit_rx AS doseUnit, route, starttime AS startTime, stoptime AS stopTime
  FROM (SELECT 'a_' || p.hadm_id AS src, m.id AS dst, p.*
        FROM c_prescriptions p JOIN medication_nodes m ON m.drugName = p.drug)
  WHERE src IN (SELECT id FROM admission_nodes)),
belongs_to_category_edges AS (
  SELECT DISTINCT 'BELONGS_TO_CATEGORY:' || id || ':' || 'icd_' || substr(icdCode, 1, 3) || '_v' || icdVersion
         AS edge_id, id AS src, 'icd_' || substr(icdCode, 1, 3) || '_v' || icdVersion AS dst
  FROM diagnosis_nodes)
"""


def graph_sql(select: str) -> str:
    """A DuckDB query over the raw tables with the cleaned and graph tables in scope."""
    from caregraph.plans.cleaning import CLEANED_TABLES_SQL
    return f"WITH {CLEANED_TABLES_SQL}, {GRAPH_TABLES_SQL} {select}"


PATIENT_NODES_SQL = graph_sql("SELECT * FROM patient_nodes")
ADMISSION_NODES_SQL = graph_sql("SELECT * FROM admission_nodes")
DIAGNOSIS_NODES_SQL = graph_sql("SELECT * FROM diagnosis_nodes")
LABTEST_NODES_SQL = graph_sql("SELECT * FROM labtest_nodes")
MEDICATION_NODES_SQL = graph_sql("SELECT * FROM medication_nodes")
CATEGORY_NODES_SQL = graph_sql("SELECT * FROM category_nodes")
HAD_ADMISSION_EDGES_SQL = graph_sql("SELECT * FROM had_admission_edges")
HAS_DIAGNOSIS_EDGES_SQL = graph_sql("SELECT * FROM has_diagnosis_edges")
HAS_LAB_RESULT_EDGES_SQL = graph_sql("SELECT * FROM has_lab_result_edges")
HAS_PRESCRIPTION_EDGES_SQL = graph_sql("SELECT * FROM has_prescription_edges")
BELONGS_TO_CATEGORY_EDGES_SQL = graph_sql("SELECT * FROM belongs_to_category_edges")
