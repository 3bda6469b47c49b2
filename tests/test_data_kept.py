"""No value is lost or cut where it should not be: file positions, captions, verdicts, graph loads."""

import json
import os

import pytest
from pyspark.sql import functions as F

from caregraph import jobs
from caregraph.operators.rows import drop_rare_repeats, keep_first, keep_last
from caregraph.plans import cohorts, evaluation, evidence, graph_store, profiling
from caregraph.plans.graph import Graph
from caregraph.sources.storage import current_run, run_dir
from caregraph.sources.tables import read_table, table_path


def test_table_without_row_numbers_gets_file_positions(spark, sf0001):
    folder = run_dir(spark, "no_row_numbers")
    raw = read_table(spark, sf0001, "patients").orderBy("_row").coalesce(1)
    raw.drop("_row").write.parquet(table_path(folder, "patients"))
    back = read_table(spark, folder, "patients")
    assert [r._row for r in back.orderBy("_row").collect()] == list(range(raw.count()))
    want = jobs.clean_patients(spark, sf0001).drop("_row")
    assert sorted(map(str, jobs.clean_patients(spark, folder).drop("_row").collect())) == sorted(map(str, want.collect()))


def test_rows_without_an_order_are_kept_last(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", None), (2, "c", 5), (2, "d", 7)], "k int, v string, _row long")
    assert {r.k: r.v for r in keep_first(df, ["k"]).collect()} == {1: "a", 2: "c"}
    assert {r.k: r.v for r in keep_last(df, ["k"]).collect()} == {1: "a", 2: "d"}


def test_rare_repeats_go_as_in_plain_deduplication(spark):
    rows = [(1, "a", 4), (1, "b", 2), (None, "c", 9), (None, "d", 3), (2, "e", 1), (3, "f", 5), (3, "f", 5), (4, None, None)]
    df = spark.createDataFrame(rows, "k int, v string, _row long")
    got = sorted(map(str, drop_rare_repeats(df, "k").collect()))
    assert got == sorted(map(str, keep_first(df, ["k"]).collect())) and len(got) == 5


def test_graph_tables_need_only_their_own_sources(spark, sf0001):
    folder = run_dir(spark, "few_tables")
    for name in ("patients", "admissions"):
        spark.read.parquet(table_path(sf0001, name)).write.parquet(table_path(folder, name))
    assert jobs.patient_nodes(spark, folder).count() == jobs.patient_nodes(spark, sf0001).count() > 0
    patient = jobs.had_admission_edges(spark, folder).select(F.substring_index("src", "_", -1).cast("long")).first()[0]
    assert cohorts.ask(jobs.graph_of(spark, folder), spark, cohorts.admission_count, subject_id=patient).count() == 1


def test_cleaning_run_gives_the_same_from_csv(spark, sf0001):
    folder = run_dir(spark, "csv_export")
    for name in jobs.schemas.CLINICAL:
        (read_table(spark, sf0001, name).coalesce(1).write.option("header", True).option("escape", '"')
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(os.path.join(folder, f"{name}.csv")))
    report = jobs.etl_run_from_csv(spark, folder)
    written = current_run(spark, "etl_run") + "/cleaned/"
    for r in report.collect():
        rows = spark.read.parquet(written + r.table)
        assert r.null_cells == sum(rows.agg(*[F.count_if(F.col(c).isNull()) for c in rows.columns]).first())
    assert report.drop("null_cells").collect() == jobs.etl_run(spark, sf0001).collect()


def test_more_than_eight_top_values(spark):
    df = spark.range(40).select((F.col("id") % 20).cast("string").alias("v"))
    assert profiling.value_distribution("t", df, [("v", 12)]).count() == 12


@pytest.mark.parametrize("length", [37, 38, 40, 41])
def test_caption_length(spark, length):
    got = spark.range(1).select(evidence.short_caption(F.lit("x" * length))).first()[0]
    assert got == ("x" * length if length <= 40 else "x" * 37 + "...")


def test_judge_replies(spark):
    # These replies are made up for the test.
    good = '{"equivalent": true, "score": 0.5}'
    replies = {"\r\n " + good + "\n": True, "```json\n" + good + "\n```\n": True, good + " as asked": False, good + good: False,
               good + ", {}": False, "[1]": False, "": False, "no": False}
    rows = spark.createDataFrame([(r,) for r in replies], "r string").select("r", evaluation.parse_verdict(F.col("r")).alias("v"))
    assert {r.r: r.v.equivalent for r in rows.collect()} == replies


def test_repeated_node_ids_load_once(spark):
    nodes = spark.createDataFrame([("lt_1", "a", None), ("lt_1", "b", 2), ("lt_2", None, None)], "id string, label string, n int")
    g, repeated = graph_store.with_unique_ids(Graph(nodes={"LabTest": nodes}))
    assert {tuple(r) for r in g.nodes["LabTest"].collect()} == {("lt_1", "b", 2), ("lt_2", None, None)}
    assert [tuple(r) for r in repeated.collect()] == [("LabTest", "lt_1", 2)]


def test_repeated_questions_get_the_same_answer(spark, sf0001):
    g = jobs.graph_of(spark, sf0001)
    patient = g.edges["HAD_ADMISSION"].select(F.substring_index("src", "_", -1).cast("long")).first()[0]
    rows = [(f"r{i}", 1, kind, "q", patient, None, "heart failure", limit)
            for i, (kind, limit) in enumerate([("patient_diagnoses", 3), ("patient_diagnoses", None), ("drugs_for_condition", 2)] * 2)]
    asked = spark.createDataFrame(rows, "request_id string, part_no int, kind string, question string, subject_id long, "
                                        "hadm_id long, term string, row_limit int")
    got = {}
    for r in evidence.batch_retrieve(g, asked).orderBy("request_id", "row_no").collect():
        got.setdefault(r.request_id, []).append(json.loads(r.result))
    assert got["r0"] == got["r3"] == got["r1"][:3] and got["r1"] == got["r4"] and got.get("r2") == got.get("r5")
    single = cohorts.ask(g, spark, cohorts.patient_diagnoses, subject_id=patient)
    assert len(got["r1"]) == min(20, single.count())


def test_changed_input_rebuilds_the_graph(spark, sf0001):
    folder = run_dir(spark, "changed_input")
    for name in jobs.schemas.CLINICAL:
        spark.read.parquet(table_path(sf0001, name)).write.parquet(table_path(folder, name))
    before = jobs.graph_of(spark, folder).nodes["Patient"].count()
    extra = spark.read.parquet(table_path(sf0001, "patients")).limit(1).withColumn("subject_id", F.lit(5).cast("long"))
    extra.write.mode("append").parquet(table_path(folder, "patients"))
    assert jobs.graph_of(spark, folder).nodes["Patient"].count() == before + 1
    assert os.path.basename(table_path(folder, "patients")) == "patients.parquet"


def test_few_repeated_keys_do_not_shuffle_the_whole_table(spark):
    rows = spark.range(50_000).select((F.col("id") % 49_990).alias("k"), F.col("id").alias("_row"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # below the size of the table
    try:
        kept = drop_rare_repeats(rows, "k")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert kept.agg(F.count("*"), F.max("_row")).first()[:] == (49_990, 49_989)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
