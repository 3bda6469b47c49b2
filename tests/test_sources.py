import gzip
import os
import tempfile

from pyspark.sql import functions as F

from caregraph.plans.cleaning import clean_labevents
from caregraph.sources import schemas
from caregraph.sources.storage import run_dir
from caregraph.sources.tables import read_csv_table, read_table
from caregraph.streaming.ingest import ingested, start_ingest


def test_csv_declared_types_null_tokens_quotes_and_positions(spark):
    folder = tempfile.mkdtemp(prefix="caregraph-csv-")
    # Made-up dictionary rows for the test.
    text = ('icd_code,icd_version,long_title\n'
            '0389,9,"Septicemia, ""unspecified"""\n'
            'N/A,10,NA\n'
            ' 4280 ,9.0,Heart failure\n')
    with gzip.open(os.path.join(folder, "d_icd_diagnoses.csv.gz"), "wt") as f:
        f.write(text)
    df = read_csv_table(spark, os.path.join(folder, "d_icd_diagnoses.csv.gz"), schemas.D_ICD_DIAGNOSES)
    got = [tuple(r) for r in df.orderBy("_row").collect()]
    assert got == [("0389", 9, 'Septicemia, "unspecified"', 0), (None, 10, None, 1), (" 4280 ", 9, "Heart failure", 2)]
    assert dict(df.dtypes)["icd_version"] == "bigint"


def test_positions_follow_file_order_across_files(spark):
    folder = tempfile.mkdtemp(prefix="caregraph-csv-")
    for i, rows in enumerate([["a", "b"], ["c"], ["d", "e", "f"]]):
        with open(os.path.join(folder, f"part-{i}.csv"), "w") as f:
            f.write("label\n" + "".join(r + "\n" for r in rows))
    schema = schemas._schema(("label", schemas.S))
    df = read_csv_table(spark, folder, schema)
    assert [r.label for r in df.orderBy("_row").collect()] == list("abcdef")
    assert sorted(r._row for r in df.collect()) == list(range(6))


def test_ingest_logs_the_ids_of_a_part_in_one_file(spark, sf0001):
    folder = run_dir(spark, "ingest_log")
    labs = read_table(spark, sf0001, "labevents")
    labs.repartition(4).write.parquet(f"{folder}/landing")
    start_ingest(spark, f"{folder}/landing", f"{folder}/cleaned", f"{folder}/checkpoint", "labevents", files_per_batch=4).awaitTermination()
    files = spark.read.parquet(f"{folder}/cleaned_keys").select("key_part", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("key_part").count().agg(F.max("count")).first()[0] == 1
    assert ingested(spark, f"{folder}/cleaned").count() == clean_labevents(labs).count()
