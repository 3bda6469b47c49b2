"""Keep a stored graph up to date while raw rows land, without building it anew.

The kept rows of each raw table are stored in parts by stay (patients by person). A batch touches
only the parts that its rows belong to: there, new rows join the kept ones under the same rule as
in the cleaning recipes (the first row by ``_row`` stays), and the parts' edges are made again from
their rows. So rows may come in any order and more than once. An edge whose stay has not landed yet
waits as a kept row, and appears when the stay does. All changes of a batch become current in one
step (see ``caregraph.sources.versions``).

Besides the parts touched, a batch reads the ids of people and of stays, and the codes and drug
names in use; of lab results, by far the most rows, it reads just the parts that share a key's hash.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caregraph.functions.text import prefixed_id
from caregraph.operators.rows import drop_rare_repeats, keep_first
from caregraph.plans import cleaning, graph
from caregraph.plans.graph import EDGE_TYPES, NODE_LABELS, Graph
from caregraph.sources import schemas
from caregraph.sources.tables import TablesOnDemand
from caregraph.sources.versions import VersionedTables

#: The raw tables that land over time; the two dictionaries are complete from the start.
LANDING = ("patients", "admissions", "diagnoses_icd", "labevents", "prescriptions")

#: How the cleaning recipes choose among the rows of a key. Drug orders all stay, but each row only once.
_FIRST = {
    "patients": lambda rows: keep_first(rows, ["subject_id"]),
    "admissions": lambda rows: keep_first(rows, ["hadm_id"]),
    "diagnoses_icd": lambda rows: keep_first(rows, ["subject_id", "hadm_id", "seq_num"]),
    "labevents": lambda rows: drop_rare_repeats(rows, "labevent_id"),
    "prescriptions": lambda rows: rows.dropDuplicates(["_row"]),
}

#: Raw table and column with the stay's id of each edge type that belongs to a stay.
_EDGES = {"HAD_ADMISSION": ("admissions", "dst"), "HAS_DIAGNOSIS": ("diagnoses_icd", "src"),
          "HAS_LAB_RESULT": ("labevents", "src"), "HAS_PRESCRIPTION": ("prescriptions", "src")}


_LAB_KEYS = "labevent_id long, hadm_id long, _row long, key_part int"


class GraphStore:
    """A stored graph in ``parts`` parts below ``folder``; both must stay the same over its life."""

    def __init__(self, spark: SparkSession, folder: str, d_icd: DataFrame, d_labitems: DataFrame, parts: int = 64):
        self.spark, self.parts, self.tables = spark, parts, VersionedTables(spark, folder)
        self.d_icd, self.d_labitems = cleaning.clean_icd_dictionary(d_icd), cleaning.clean_lab_dictionary(d_labitems)
        self.lab_keys = f"{folder}/lab_keys"
        spark.createDataFrame([], _LAB_KEYS).write.mode("ignore").partitionBy("key_part").parquet(self.lab_keys)
        self.schema = {t: cleaning.RECIPES[t](spark.createDataFrame([], schemas.CLINICAL[t])).schema for t in LANDING}
        empty = {t: spark.createDataFrame([], s) for t, s in self.schema.items()} | {"d_icd_diagnoses": self.d_icd, "d_labitems": self.d_labitems}
        sample = graph.build_graph(empty, lambda name, build: _medications(empty["prescriptions"]) if name == "Medication" else build())
        self.graph_schema = {name: df.schema for name, df in [*sample.nodes.items(), *sample.edges.items()]}

    def part(self, node_id: Column | str) -> Column:
        return F.pmod(F.xxhash64(node_id), F.lit(self.parts)).cast("int").alias("part")

    def home(self, table: str) -> Column:
        """The part of a raw row: that of its person in ``patients``, else of its stay."""
        return self.part(prefixed_id("p_", "subject_id") if table == "patients" else prefixed_id("a_", "hadm_id"))

    def _saved(self, rows: DataFrame) -> DataFrame:
        """Rows of the batch written once, as many steps start from them."""
        path = f"{self.tables.folder}/landed/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def add(self, landed: Mapping[str, DataFrame]) -> None:
        """Merge new raw rows of any of the landing tables into the graph."""
        known, written = self.tables.current()[1], {}
        touched = {t: set() for t in LANDING}

        def rows(table: str, parts: set[int] | None = None) -> DataFrame:
            return self.tables.read(f"rows/{table}", self.schema[table], parts, {**known, **written})

        for table, raw in landed.items():
            new, gone = self._saved(cleaning.RECIPES[table](raw)), None
            if new.isEmpty():
                continue
            if table == "labevents":
                new, gone = map(self._saved, self._lab_owners(new))
            moved = new.select(self.home(table)) if gone is None else new.select(self.home(table)).union(gone.select(self.home(table)))
            touched[table] = parts = {r.part for r in moved.distinct().collect()}
            if parts:
                old = rows(table, parts)
                old = old if gone is None else old.join(gone, ["labevent_id", "hadm_id"], "left_anti").select(*old.columns)
                kept = _FIRST[table](old.unionByName(new.select(*old.columns)))
                written |= self.tables.write(f"rows/{table}", kept.withColumn("part", self.home(table)), parts)

        stays = touched["admissions"]
        if touched["patients"]:
            people = cleaning.clean_patients(landed["patients"]).select("subject_id")
            waiting = rows("admissions").join(people, "subject_id", "left_semi").select(self.home("admissions"))
            touched["admissions"] = stays | {r.part for r in waiting.distinct().collect()}
            people = graph.patient_nodes(rows("patients", touched["patients"]))
            written |= self.tables.write("Patient", people.withColumn("part", self.part("id")), touched["patients"])
        if stays:
            nodes = graph.admission_nodes(rows("admissions", stays))
            written |= self.tables.write("Admission", nodes.withColumn("part", self.part("id")), stays)
        for name, (table, stay) in _EDGES.items():
            if parts := touched[table] | stays:
                edges = self._edges(name, table, parts, rows)
                written |= self.tables.write(name, edges.withColumn("part", self.part(stay)), parts)
        written |= self._dictionary_tables(touched, rows, {**known, **written})
        if written:
            self.tables.publish(written)

    def _edges(self, name: str, table: str, parts: set[int], rows) -> DataFrame:
        make = {
            "Patient": lambda: graph.patient_nodes(rows("patients")),
            "Admission": lambda: graph.admission_nodes(rows("admissions", parts)),
            "Diagnosis": lambda: graph.diagnosis_nodes(rows(table, parts), self.d_icd),
            "LabTest": lambda: graph.labtest_nodes(self.d_labitems),
            "Medication": lambda: _medications(rows(table, parts)),
        }
        return graph.BUILDERS[name][1]({table: rows(table, parts)}, Graph(nodes=TablesOnDemand(make, lambda label: make[label]())))

    def _dictionary_tables(self, touched: Mapping[str, set[int]], rows, known: dict) -> dict:
        """Tables whose size follows the codes and drug names in use; each is written whole, as part 0."""
        out: dict = {}

        def in_use(table: str, columns: list[str]) -> DataFrame:
            own = rows(table, touched[table]).select(*columns, self.home(table)).distinct()
            out.update(self.tables.write(f"used/{table}", own, touched[table]))
            return self.tables.read(f"used/{table}", own.drop("part").schema, None, {**known, **out}).distinct()

        whole = {}
        if ("LabTest", 0) not in known:
            whole["LabTest"] = graph.labtest_nodes(self.d_labitems)
        if touched["prescriptions"]:
            whole["Medication"] = _medications(in_use("prescriptions", ["drug"]))
        if touched["diagnoses_icd"]:
            codes = {"diagnoses_icd": in_use("diagnoses_icd", ["icd_code", "icd_version"]), "d_icd_diagnoses": self.d_icd}
            g = graph.build_graph(codes)
            whole |= {"Diagnosis": g.nodes["Diagnosis"], "ICD_Category": g.nodes["ICD_Category"], "BELONGS_TO_CATEGORY": g.edges["BELONGS_TO_CATEGORY"]}
        for name, df in whole.items():
            out |= self.tables.write(name, df.withColumn("part", F.lit(0)), [0])
        return out

    def _lab_owners(self, new: DataFrame) -> tuple[DataFrame, DataFrame]:
        """New lab results without those that gave way to an earlier copy, and kept ones that now give way.

        Copies may name different stays and so lie in different parts. A log of the keys seen, in
        parts by their hash, tells of them; of the log, a batch reads the parts of its own keys.
        """
        key = F.pmod(F.xxhash64("labevent_id"), F.lit(self.parts)).cast("int")
        keys = new.select("labevent_id", "hadm_id", "_row", key.alias("key_part"))
        parts = [r.key_part for r in keys.select("key_part").distinct().collect()]
        seen = self.spark.read.schema(_LAB_KEYS).parquet(self.lab_keys).filter(F.col("key_part").isin(parts)).select("labevent_id", F.col("hadm_id").alias("_stay"), F.col("_row").alias("_seen"))
        later = keys.select("labevent_id", "_row").join(seen, "labevent_id").filter("_seen < _row").select("labevent_id", "_row").distinct()
        first = new.join(self._saved(later), ["labevent_id", "_row"], "left_anti").select(*new.columns)
        gone = (first.select("labevent_id", "hadm_id", "_row").join(seen, "labevent_id").filter((F.col("_seen") > F.col("_row")) & (F.col("_stay") != F.col("hadm_id")))
                .select("labevent_id", F.col("_stay").alias("hadm_id")).distinct())
        log = first.select(*keys.columns[:3], key.alias("key_part")).hint("rebalance", "key_part")
        log.write.mode("append").partitionBy("key_part").parquet(self.lab_keys)
        return first, gone

    def graph(self) -> Graph:
        """The current graph. Medication ids are digests of the names, so they never change."""
        entries = self.tables.current()[1]

        def table(name: str) -> DataFrame:
            return self.tables.read(name, self.graph_schema[name], None, entries)

        return Graph(TablesOnDemand(NODE_LABELS, table), TablesOnDemand(EDGE_TYPES, table))

    def counts(self) -> DataFrame:
        """``kind, name, count`` of every node label and edge type, 0 where empty."""
        g = self.graph()
        rows = [(kind, name, df.count()) for kind, tables in (("node", g.nodes), ("edge", g.edges)) for name, df in tables.items()]
        return self.spark.createDataFrame(rows, "kind string, name string, count long")


def _medications(prescriptions: DataFrame) -> DataFrame:
    names = prescriptions.select(F.col("drug").alias("drugName")).distinct()
    return names.select(F.concat(F.lit("med_"), F.md5(F.col("drugName").cast("binary"))).alias("id"), "drugName")


def start_graph_load(store: GraphStore, landing: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Load the Parquet files that land in ``landing/<table>/`` into the graph, and go on where the last run stopped.

    One query reads all five tables, so that a batch changes the graph in one step. Up to
    ``files_per_batch`` new files of each table make a batch.
    """
    def landed(table: str) -> DataFrame:
        schema = schemas.CLINICAL[table]
        rows = store.spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{landing}/{table}")
        return rows.select(F.struct(*schema.names).alias(table))

    def add(batch: DataFrame, _: int) -> None:
        store.add({t: batch.filter(F.col(t).isNotNull()).select(f"{t}.*") for t in LANDING})

    stream = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(landed, LANDING))
    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
