"""Entry points: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet file per raw table, named after the table. Every job reads the
raw tables it needs and applies the cleaning recipes; graph questions run on stored graph tables,
which are built when a job first uses them. Jobs that save output write below the session's shared checkpoint folder (``caregraph.sources.storage``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caregraph.operators.compare import same_rows
from caregraph.plans import associations, changes, cleaning, cohorts, etl, evaluation, evidence, graph_store, lineage, profiling, quality, releases, timeline
from caregraph.plans.graph import BUILDERS, Graph, build_graph, with_patient_part
from caregraph.sources import graph_files, schemas
from caregraph.sources.storage import current_run, publish_run, run_dir
from caregraph.sources.tables import TablesOnDemand, read_csv_sources, read_table, read_tables, table_path


def raw_tables(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    return read_tables(spark, tables_dir, names or list(schemas.CLINICAL))


def cleaned_tables(spark: SparkSession, tables_dir: str) -> TablesOnDemand:
    """The seven cleaned tables; a raw table is only read if its cleaned one is used."""
    return TablesOnDemand(schemas.CLINICAL, lambda name: cleaning.RECIPES[name](read_table(spark, tables_dir, name)))


_STORED_TABLES: dict[tuple, str] = {}

#: Edge tables that the stored graph divides by patient, so that a question about one reads one part.
_BY_PATIENT = ("HAD_ADMISSION", "HAS_DIAGNOSIS", "HAS_LAB_RESULT", "HAS_PRESCRIPTION")


def _input_stamps(spark: SparkSession, tables_dir: str) -> dict[str, tuple]:
    """Names, sizes and modification times of each raw table's files, on any storage that Spark reads."""
    present = table_path(tables_dir, "{" + ",".join(schemas.CLINICAL) + "}")
    files = spark.read.format("binaryFile").load(present).select("path", "length", "modificationTime").collect()
    return {name: tuple(sorted(tuple(r) for r in files if f"/{name}.parquet" in r.path)) for name in schemas.CLINICAL}


def graph_of(spark: SparkSession, tables_dir: str, parts: int = 16) -> Graph:
    """The graph of the raw tables in ``tables_dir``, whose tables are stored once per session.

    A node or edge table is built when it is first used, from only the raw tables it depends on, and
    written to a new folder under the shared checkpoint directory. Later uses in the same session
    read it back as long as those raw tables are unchanged. Edges of stays are stored in ``parts``
    parts by patient.
    """
    stamps = _input_stamps(spark, tables_dir)

    def store(name: str, build) -> DataFrame:
        key = (spark.sparkContext.applicationId, name, parts, *[stamps[raw] for raw in BUILDERS[name][0]])
        if key not in _STORED_TABLES:
            path = graph_store.table_folder(run_dir(spark, "graph"), name)
            if name in _BY_PATIENT:
                edges = build()
                graph_store.write_in_parts(with_patient_part(name, edges, edges if name == "HAD_ADMISSION" else g.edges["HAD_ADMISSION"], parts), path)
            else:
                graph_store.write_table(build(), path)
            _STORED_TABLES[key] = path
        stored = spark.read.parquet(_STORED_TABLES[key])
        if name not in _BY_PATIENT:
            return stored
        g.parted[name] = stored
        return stored.drop("part")

    g = build_graph(cleaned_tables(spark, tables_dir), store)
    g.parts = parts
    return g


def requests_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "requests")


# ---------------------------------------------------------------- cleaning

def clean_patients(spark, tables_dir):
    return cleaning.clean_patients(read_table(spark, tables_dir, "patients"))


def clean_admissions(spark, tables_dir):
    return cleaning.clean_admissions(read_table(spark, tables_dir, "admissions"))


def clean_diagnoses(spark, tables_dir):
    return cleaning.clean_diagnoses(read_table(spark, tables_dir, "diagnoses_icd"))


def clean_labevents(spark, tables_dir):
    return cleaning.clean_labevents(read_table(spark, tables_dir, "labevents"))


def clean_prescriptions(spark, tables_dir):
    return cleaning.clean_prescriptions(read_table(spark, tables_dir, "prescriptions"))


def clean_icd_dictionary(spark, tables_dir):
    return cleaning.clean_icd_dictionary(read_table(spark, tables_dir, "d_icd_diagnoses"))


def clean_lab_dictionary(spark, tables_dir):
    return cleaning.clean_lab_dictionary(read_table(spark, tables_dir, "d_labitems"))


def flag_range_outliers(spark, tables_dir):
    return cleaning.flag_range_outliers(read_table(spark, tables_dir, "labevents"))


# ---------------------------------------------------------------- graph questions

def _ask(fn, **params):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return cohorts.ask(graph_of(spark, tables_dir), spark, fn, **params)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


admission_count = _ask(cohorts.admission_count, subject_id=cohorts.DEFAULT_SUBJECT)
outlier_lab_count = _ask(cohorts.outlier_lab_count, subject_id=cohorts.DEFAULT_SUBJECT)
flagged_lab_count = _ask(cohorts.flagged_lab_count, subject_id=cohorts.DEFAULT_SUBJECT)
admission_diagnoses = _ask(cohorts.admission_diagnoses, subject_id=cohorts.DEFAULT_SUBJECT)
patient_diagnoses = _ask(cohorts.patient_diagnoses, subject_id=cohorts.DEFAULT_SUBJECT)
patient_medications = _ask(cohorts.patient_medications, subject_id=cohorts.DEFAULT_SUBJECT)
patient_summary = _ask(cohorts.patient_summary, subject_id=cohorts.DEFAULT_SUBJECT)
formulary_drugs_for_condition = _ask(cohorts.formulary_drugs_for_condition, term="heart failure")
drugs_for_condition = _ask(cohorts.drugs_for_condition, term="angina")
top_abnormal_labs_for_condition = _ask(cohorts.top_abnormal_labs_for_condition, term="heart failure")
drug_cohort_profile = _ask(cohorts.drug_cohort_profile, term="Aspirin")


def patient_summary_all(spark, tables_dir):
    return cohorts.patient_summary_all(graph_of(spark, tables_dir))


def top_abnormal_labs_all_categories(spark, tables_dir):
    return cohorts.top_abnormal_labs_all_categories(graph_of(spark, tables_dir))


def age_by_primary_category(spark, tables_dir):
    return cohorts.age_by_primary_category(graph_of(spark, tables_dir))


def top_categories(spark, tables_dir):
    return cohorts.top_categories(graph_of(spark, tables_dir))


def most_common_diagnoses(spark, tables_dir):
    return cohorts.most_common_diagnoses(graph_of(spark, tables_dir))


def patient_diagnosis_paths(spark, tables_dir):
    return cohorts.patient_diagnosis_paths(graph_of(spark, tables_dir))


def search_conditions(spark, tables_dir):
    """Search terms of every 'search_conditions' request part against diagnosis and category titles."""
    from pyspark.sql import functions as F
    req = requests_of(spark, tables_dir).filter(F.col("kind") == "search_conditions")
    params = req.dropDuplicates(cohorts.KEY).select(*cohorts.KEY, "subject_id", "hadm_id", "term")
    return cohorts.search_conditions(graph_of(spark, tables_dir), params).drop("_ord")


def comorbid_conditions(spark, tables_dir):
    """Pairs of conditions that patients have, and how much more often than chance."""
    return associations.comorbid_conditions(graph_of(spark, tables_dir))


def drug_condition_associations(spark, tables_dir):
    """How common each drug is in stays with each condition, compared with all stays."""
    return associations.drug_condition_associations(graph_of(spark, tables_dir))


def patient_timeline(spark, tables_dir):
    """Stays, diagnoses, outlying lab results and drug orders of every patient in time order."""
    return timeline.patient_timeline(graph_of(spark, tables_dir))


def lab_trend(spark, tables_dir):
    """Every patient's lab values over time, by lab item."""
    return timeline.lab_trend(graph_of(spark, tables_dir))


# ---------------------------------------------------------------- sources, cleaning run, round trip

def read_sources(spark, tables_dir):
    """Rows and columns of each of the seven raw tables, read with declared types; each table is
    also exposed as a temporary view under its file name."""
    return etl.read_sources_summary(read_tables(spark, tables_dir, list(schemas.CLINICAL), register=True))


def etl_run(spark, tables_dir):
    """Clean and save all seven tables, write lineage and quality output, report row counts.

    The output is published as the current cleaning run (``current_run(spark, "etl_run")``).
    """
    return _cleaning_run(spark, raw_tables(spark, tables_dir)).drop("null_cells")


def _cleaning_run(spark, raw):
    folder = run_dir(spark, "etl_run")
    report = etl.etl_run(spark, raw, folder)
    publish_run(spark, "etl_run", folder)
    return report


def etl_run_from_csv(spark, raw_dir):
    """The cleaning run on CSV exports (plain or gzip) instead of Parquet tables; also counts nulls in the cleaned tables."""
    return _cleaning_run(spark, read_csv_sources(spark, raw_dir))


def cleaned_roundtrip(spark, tables_dir):
    return etl.cleaned_roundtrip(spark, raw_tables(spark, tables_dir), run_dir(spark, "cleaned_roundtrip"))


def cleaning_changes(spark, tables_dir):
    """Every value that cleaning changes and every row it drops, with the responsible step."""
    return changes.cleaning_changes(raw_tables(spark, tables_dir))


def lineage_records(spark, tables_dir):
    """The ten lineage records of a cleaning run over the raw tables (saved as a table too)."""
    raw = raw_tables(spark, tables_dir)
    counts = lineage.step_counts(raw, cleaning.clean_prescriptions(raw["prescriptions"]))
    records = lineage.lineage_records(spark, counts)
    folder = run_dir(spark, "lineage_records")
    records.write.parquet(folder)
    publish_run(spark, "lineage_records", folder)
    return records


# ---------------------------------------------------------------- quality

def _quality_of(name):
    def job(spark, tables_dir):
        return quality.check_table(name, cleaning.RECIPES[name](read_table(spark, tables_dir, name)))
    job.__name__ = f"quality_{name}"
    return job


quality_patients = _quality_of("patients")
quality_admissions = _quality_of("admissions")
quality_diagnoses = _quality_of("diagnoses_icd")
quality_icd_dictionary = _quality_of("d_icd_diagnoses")
quality_lab_dictionary = _quality_of("d_labitems")
quality_labevents = _quality_of("labevents")
quality_prescriptions = _quality_of("prescriptions")


def quality_report(spark, tables_dir):
    """All 45 rules on the seven cleaned tables; the report is saved as a table."""
    report = quality.quality_report(cleaned_tables(spark, tables_dir))
    path = run_dir(spark, "quality_report")
    report.write.parquet(path)
    return spark.read.parquet(path)


def quality_suite(spark, tables_dir):
    """Pass or fail per cleaned table and overall; the per-rule report is saved beside it."""
    report = quality.quality_report(cleaned_tables(spark, tables_dir))
    path = run_dir(spark, "quality_suite")
    report.write.parquet(path + "/report")
    summary = quality.quality_suite(spark.read.parquet(path + "/report"))
    summary.write.parquet(path + "/summary")
    return spark.read.parquet(path + "/summary")


# ---------------------------------------------------------------- profiling

def profile_columns(spark, tables_dir):
    raw = raw_tables(spark, tables_dir)
    out = None
    for name, df in raw.items():
        part = profiling.profile_columns(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def value_distribution(spark, tables_dir):
    out = None
    for name, cols in profiling.DISTRIBUTIONS.items():
        part = profiling.value_distribution(name, read_table(spark, tables_dir, name), cols)
        out = part if out is None else out.unionByName(part)
    return out


def numeric_summary(spark, tables_dir):
    ages = profiling.numeric_summary("anchor_age", read_table(spark, tables_dir, "patients"))
    values = profiling.numeric_summary("valuenum", read_table(spark, tables_dir, "labevents"))
    return ages.unionByName(values)


def key_cardinality(spark, tables_dir):
    return profiling.key_cardinality(raw_tables(spark, tables_dir, ["diagnoses_icd", "d_icd_diagnoses", "d_labitems"]))


def hierarchy_preview(spark, tables_dir):
    return profiling.hierarchy_preview(read_table(spark, tables_dir, "d_icd_diagnoses"))


def profile_labevents(spark, tables_dir):
    return profiling.profile_labevents(read_table(spark, tables_dir, "labevents"))


def profile_prescriptions(spark, tables_dir):
    return profiling.profile_prescriptions(read_table(spark, tables_dir, "prescriptions"))


def head_sample(spark, tables_dir):
    return profiling.head_sample(read_table(spark, tables_dir, "labevents"), 10)


def approx_top_drugs(spark, tables_dir):
    return profiling.approx_top_drugs(read_table(spark, tables_dir, "prescriptions"))


def approx_key_cardinality(spark, tables_dir):
    return profiling.approx_key_cardinality(raw_tables(spark, tables_dir, ["labevents", "prescriptions", "diagnoses_icd"]))


def profile_all_tables(spark, tables_dir):
    """The whole profiling report as one table of ``section, table, item, measure, value`` rows
    (all values as text), so every profile of the seven raw tables can be read side by side."""
    from pyspark.sql import functions as F

    def long(section, df, table_col, item_cols):
        measures = [c for c in df.columns if c not in (table_col, *item_cols)]
        table = F.col(table_col) if table_col else F.lit(None).cast("string")
        item = F.concat_ws("/", *[F.col(c).cast("string") for c in item_cols]) if item_cols else F.lit(None)
        return df.select(F.lit(section).alias("section"), table.cast("string").alias("table"),
                         item.cast("string").alias("item"),
                         F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("string").alias("value"))
                                            for m in measures])))
    parts = [
        long("columns", profile_columns(spark, tables_dir), "table", ["column"]),
        long("values", value_distribution(spark, tables_dir), "table", ["column", "rank"]),
        long("numeric", numeric_summary(spark, tables_dir), None, ["column"]),
        long("keys", key_cardinality(spark, tables_dir), "table", ["measure"]),
        long("hierarchy", hierarchy_preview(spark, tables_dir), None, ["icd_version", "rank"]),
        long("labevents", profile_labevents(spark, tables_dir), None, ["measure"]),
        long("prescriptions", profile_prescriptions(spark, tables_dir), None, ["measure", "item"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- graph build, store and reports

def _node(label):
    def job(spark, tables_dir):
        return graph_of(spark, tables_dir).nodes[label]
    job.__name__ = f"{label.lower()}_nodes"
    return job


def _edge(etype):
    def job(spark, tables_dir):
        return graph_of(spark, tables_dir).edges[etype]
    job.__name__ = f"{etype.lower()}_edges"
    return job


patient_nodes = _node("Patient")
admission_nodes = _node("Admission")
diagnosis_nodes = _node("Diagnosis")
labtest_nodes = _node("LabTest")
medication_nodes = _node("Medication")
category_nodes = _node("ICD_Category")
had_admission_edges = _edge("HAD_ADMISSION")
has_diagnosis_edges = _edge("HAS_DIAGNOSIS")
has_lab_result_edges = _edge("HAS_LAB_RESULT")
has_prescription_edges = _edge("HAS_PRESCRIPTION")
belongs_to_category_edges = _edge("BELONGS_TO_CATEGORY")


def graph_build(spark, tables_dir):
    """Build and write the eleven node and edge tables; report rows per table. Edges dropped for
    a missing end are written beside them."""
    cleaned, folder = cleaned_tables(spark, tables_dir), run_dir(spark, "graph_build")
    g = build_graph(cleaned, lambda name, build: graph_store.write_table(build(), graph_store.table_folder(folder, name)))
    report = graph_store.table_sizes(g)
    graph_store.resolve_endpoints_report(cleaned, g).write.parquet(folder + "/rejected_edges")
    publish_run(spark, "graph_build", folder)
    return report


def release_graph(spark, tables):
    """Build the graph of a new delivery of raw tables and publish it in place of the current one.

    Reports how many elements of each label and type the release adds, removes, changes and leaves.
    The elements that are not the same are saved beside the graph. Readers of the graph before go on
    undisturbed.
    """
    cleaned = TablesOnDemand(schemas.CLINICAL, lambda name: cleaning.RECIPES[name](tables[name]))
    folder, before = run_dir(spark, "graph_release"), current_run(spark, "graph_release")
    build_in = build_graph(cleaned, lambda name, build: graph_store.write_table(build(), graph_store.table_folder(folder, name)))
    graph_store.table_sizes(build_in)
    new = graph_store.read_graph(spark, folder)
    old = graph_store.read_graph(spark, before) if before else graph_store.without_elements(new)
    releases.element_changes(old, new).write.parquet(folder + "/changes")
    report = releases.change_counts(old, new, spark.read.parquet(folder + "/changes"))
    publish_run(spark, "graph_release", folder)
    return report


def graph_load(spark, tables_dir):
    """Build the graph into a fresh store folder, read it back and report node and edge counts.

    An id offered twice within a label is loaded once. Beside the store lie ``repeated_ids`` and
    ``dropped_edges``, the edges without a start or end node.
    """
    cleaned = cleaned_tables(spark, tables_dir)
    g, repeated = graph_store.with_unique_ids(graph_of(spark, tables_dir))
    folder = run_dir(spark, "graph_load")
    graph_store.write_graph(g, folder)
    repeated.write.parquet(folder + "/repeated_ids")
    graph_store.resolve_endpoints_report(cleaned, graph_store.read_graph(spark, folder)).write.parquet(folder + "/dropped_edges")
    return graph_store.graph_load_counts(graph_store.read_graph(spark, folder))


def node_counts(spark, tables_dir):
    return graph_store.node_counts(graph_of(spark, tables_dir))


def edge_counts(spark, tables_dir):
    return graph_store.edge_counts(graph_of(spark, tables_dir))


def graph_schema_sample(spark, tables_dir):
    return graph_store.graph_schema_sample(graph_of(spark, tables_dir))


def resolve_endpoints(spark, tables_dir):
    return graph_store.resolve_endpoints_report(cleaned_tables(spark, tables_dir), graph_of(spark, tables_dir))


def merge_edges(spark, tables_dir):
    return graph_store.merge_edges_report(cleaned_tables(spark, tables_dir), graph_of(spark, tables_dir))


def append_edges(spark, tables_dir):
    return graph_store.append_edges(graph_of(spark, tables_dir))


def upsert_nodes(spark, tables_dir):
    return graph_store.upsert_patient_nodes(read_table(spark, tables_dir, "patients"))


def node_key_violations(spark, tables_dir):
    return graph_store.node_key_violations(raw_tables(spark, tables_dir, ["patients", "admissions", "d_labitems"]))


def graph_export(spark, tables_dir):
    folder = run_dir(spark, "graph_export")
    report = graph_files.export_graph(graph_of(spark, tables_dir), folder)
    publish_run(spark, "graph_export", folder)
    return report


def graph_import(spark, tables_dir):
    """Export the built graph, read the files back and compare each table with the original."""
    g = graph_of(spark, tables_dir)
    stored = run_dir(spark, "graph_import")
    graph_store.write_graph(g, stored + "/store")
    g = graph_store.read_graph(spark, stored + "/store")
    graph_files.export_graph(g, stored + "/files")
    back = graph_files.import_graph(spark, stored + "/files", g)
    rows = []
    for name in list(g.nodes) + list(g.edges):
        a = g.nodes.get(name, g.edges.get(name))
        b = back.nodes.get(name, back.edges.get(name))
        rows.append((name, b.count(), same_rows(a, b)))
    return spark.createDataFrame(rows, "name string, rows_read bigint, equal boolean")


# ---------------------------------------------------------------- lineage questions

def lineage_graph(spark, tables_dir):
    return lineage.lineage_graph(read_table(spark, tables_dir, "lineage_log"))


def lineage_upstream(spark, tables_dir):
    return lineage.lineage_upstream(read_table(spark, tables_dir, "lineage_log"))


def lineage_impact(spark, tables_dir):
    return lineage.lineage_impact(read_table(spark, tables_dir, "lineage_log"))


def lineage_discover(spark, tables_dir):
    return lineage.lineage_discover(read_table(spark, tables_dir, "lineage_log"))


# ---------------------------------------------------------------- evidence

def batch_retrieve(spark, tables_dir):
    return evidence.batch_retrieve(graph_of(spark, tables_dir), requests_of(spark, tables_dir))


def evidence_subgraph(spark, tables_dir):
    return evidence.evidence_subgraph(graph_of(spark, tables_dir), requests_of(spark, tables_dir))


def node_captions(spark, tables_dir):
    return evidence.node_captions(graph_of(spark, tables_dir))


def induced_subgraph(spark, tables_dir):
    return evidence.induced_subgraph(graph_of(spark, tables_dir), requests_of(spark, tables_dir))


def subgraph_summary(spark, tables_dir):
    return evidence.subgraph_summary(graph_of(spark, tables_dir), requests_of(spark, tables_dir))


def merge_subgraphs(spark, tables_dir):
    return evidence.merge_subgraphs(graph_of(spark, tables_dir), requests_of(spark, tables_dir))


def evidence_context(spark, tables_dir):
    req = requests_of(spark, tables_dir)
    return evidence.evidence_context(evidence.batch_retrieve(graph_of(spark, tables_dir), req), req)


def expand_subquestions(spark, tables_dir):
    return evidence.expand_subquestions(read_table(spark, tables_dir, "decompositions"), requests_of(spark, tables_dir))


# ---------------------------------------------------------------- evaluation

def _cases(spark, tables_dir):
    return read_table(spark, tables_dir, "eval_cases"), read_table(spark, tables_dir, "result_cells")


def flatten_values(spark, tables_dir):
    return evaluation.flatten_values(read_table(spark, tables_dir, "result_cells"))


def scalar_match(spark, tables_dir):
    return evaluation.scalar_match(*_cases(spark, tables_dir))


def set_match(spark, tables_dir):
    return evaluation.set_match(*_cases(spark, tables_dir))


def result_recall(spark, tables_dir):
    return evaluation.result_recall(*_cases(spark, tables_dir))


def result_precision(spark, tables_dir):
    return evaluation.result_precision(*_cases(spark, tables_dir))


def validation_scorecard(spark, tables_dir):
    """Score every case and write the scorecard as a JSON results file."""
    card = evaluation.validation_scorecard(*_cases(spark, tables_dir))
    path = run_dir(spark, "validation_scorecard")
    card.write.json(path)
    return card


def scenario_summary(spark, tables_dir):
    return evaluation.scenario_summary(*_cases(spark, tables_dir))


def traverse(spark, tables_dir):
    """Patient -> stay -> diagnosis -> category paths of the default patient (last hop optional)."""
    from caregraph.plans.traverse import patient_pattern
    return patient_pattern(graph_of(spark, tables_dir), cohorts.DEFAULT_SUBJECT)


def abnormal_rate_by_lab(spark, tables_dir):
    """Per lab label: results, abnormal flags, range outliers, their shares and disagreements."""
    return cohorts.abnormal_rate_by_lab(graph_of(spark, tables_dir))
