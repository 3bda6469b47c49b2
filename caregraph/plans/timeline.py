"""What happened to each patient in time order, and how lab values went over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.operators.rows import number_within
from caregraph.plans.cohorts import in_formulary
from caregraph.plans.graph import Graph, graph_sql

#: Kinds of events, in the order in which those of one time are listed.
EVENTS = ("stay", "diagnosis", "lab", "drug")


def _known_stays(g: Graph) -> DataFrame:
    """Stays of known patients with the fields that their events need."""
    people = g.nodes["Patient"].select(F.col("id").alias("patient"), F.col("subjectId").alias("subject_id"))
    had = g.edges["HAD_ADMISSION"].select(F.col("edge_id").alias("stay_edge"), F.col("src").alias("patient"), F.col("dst").alias("stay"))
    stays = g.nodes["Admission"].select(F.col("id").alias("stay"), F.col("hadmId").alias("hadm_id"), "admitTime", "dischargeTime", "admissionType")
    return had.join(people, "patient").join(stays, "stay")


def patient_timeline(g: Graph) -> DataFrame:
    """Stays, diagnoses, outlying lab results and formulary drug orders of every patient, numbered in time order.

    Diagnoses carry no time of their own and take their stay's admission. Events without a start come
    last. Times are copied as they are, even an end before its start.
    """
    stays, no_time, no_value = _known_stays(g), F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("double")

    def events(kind: str, rows: DataFrame, start, end, name: str, value=no_value, edge: str = "edge_id") -> DataFrame:
        return rows.select("subject_id", F.lit(EVENTS.index(kind)).alias("_kind"), F.lit(kind).alias("event"), F.col(start).alias("start_time"),
                           (F.col(end) if isinstance(end, str) else end).alias("end_time"), "hadm_id", F.col(name).alias("name"),
                           value.alias("value"), F.col(edge).alias("edge_id"))

    def edges(name: str) -> DataFrame:
        return g.edges[name].withColumnRenamed("src", "stay")

    short = stays.select("stay", "subject_id", "hadm_id")
    titles = g.nodes["Diagnosis"].select(F.col("id").alias("dst"), "icdTitle")
    labels = g.nodes["LabTest"].select(F.col("id").alias("dst"), "label")
    drugs = g.nodes["Medication"].filter(in_formulary(F.col("drugName"))).select(F.col("id").alias("dst"), "drugName")
    parts = [
        events("stay", stays, "admitTime", "dischargeTime", "admissionType", edge="stay_edge"),
        events("diagnosis", edges("HAS_DIAGNOSIS").join(stays.select(*short.columns, "admitTime"), "stay").join(titles, "dst"), "admitTime", no_time, "icdTitle"),
        events("lab", edges("HAS_LAB_RESULT").filter("outlier").join(short, "stay").join(labels, "dst"), "chartTime", no_time, "label", F.col("value")),
        events("drug", edges("HAS_PRESCRIPTION").join(short, "stay").join(drugs, "dst"), "startTime", "stopTime", "drugName"),
    ]
    numbered = number_within(reduce(DataFrame.unionByName, parts), ["subject_id"],
                             [F.col("start_time").isNull(), F.col("start_time"), F.col("_kind"), F.col("edge_id")], "event_no")
    return numbered.select("subject_id", "event_no", "event", "start_time", "end_time", "hadm_id", "name", "value", "edge_id")


def lab_trend(g: Graph) -> DataFrame:
    """Every lab result of known patients, numbered by time for each patient and lab item, over all stays.

    Results without a number keep their row; values in different units stay as they are.
    """
    stays = _known_stays(g).select(F.col("stay").alias("src"), "subject_id", "hadm_id")
    items = g.nodes["LabTest"].select(F.col("id").alias("dst"), F.col("itemId").alias("item_id"), "label")
    results = g.edges["HAS_LAB_RESULT"].join(stays, "src").join(items, "dst")
    numbered = number_within(results, ["subject_id", "item_id"], [F.col("chartTime"), F.col("edge_id")], "result_no")
    return numbered.select("subject_id", "item_id", "result_no", "label", "hadm_id", F.col("chartTime").alias("chart_time"), "value",
                           F.col("valueuom").alias("unit"), F.col("refRangeLower").alias("range_lower"), F.col("refRangeUpper").alias("range_upper"),
                           "outlier", "edge_id")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STAYS = """, stays AS (
  SELECT h.edge_id, h.dst AS stay, p.subjectId, a.hadmId, a.admitTime, a.dischargeTime, a.admissionType
  FROM had_admission_edges h JOIN patient_nodes p ON p.id = h.src JOIN admission_nodes a ON a.id = h.dst)"""

PATIENT_TIMELINE_SQL = graph_sql(_STAYS + """, events AS (
  SELECT subjectId, 0 AS kind, 'stay' AS event, admitTime AS s, dischargeTime AS e, hadmId, admissionType AS name, NULL::DOUBLE AS value, edge_id FROM stays
  UNION ALL SELECT subjectId, 1, 'diagnosis', admitTime, NULL, hadmId, n.icdTitle, NULL, d.edge_id
  FROM has_diagnosis_edges d JOIN stays ON stay = d.src JOIN diagnosis_nodes n ON n.id = d.dst
  UNION ALL SELECT subjectId, 2, 'lab', chartTime, NULL, hadmId, n.label, l.value, l.edge_id
  FROM has_lab_result_edges l JOIN stays ON stay = l.src JOIN labtest_nodes n ON n.id = l.dst WHERE l.outlier
  UNION ALL SELECT subjectId, 3, 'drug', startTime, stopTime, hadmId, n.drugName, NULL, r.edge_id
  FROM has_prescription_edges r JOIN stays ON stay = r.src JOIN medication_nodes n ON n.id = r.dst WHERE NOT starts_with(lower(n.drugName), '*nf'))
SELECT subjectId, row_number() OVER (PARTITION BY subjectId ORDER BY s NULLS LAST, kind, edge_id), event, s, e, hadmId, name, value, edge_id FROM events""")

LAB_TREND_SQL = graph_sql(_STAYS + """
SELECT subjectId, itemId, row_number() OVER (PARTITION BY subjectId, itemId ORDER BY chartTime NULLS FIRST, l.edge_id), label, hadmId, chartTime, value,
       valueuom, refRangeLower, refRangeUpper, outlier, l.edge_id
FROM has_lab_result_edges l JOIN stays ON stay = l.src JOIN labtest_nodes n ON n.id = l.dst""")
