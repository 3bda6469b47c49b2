"""The text operators applied to the standard tables: each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.llm import byte_pairs, decontaminate, licenses, lines, mixing, pages, passages, quality, secrets, simhash
from caregraph.llm.text_tables import saved


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document. A third of the documents, by a checksum of their id, is
    held out: their labels are not learnt from, so the model's accuracy can be measured on them."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = table(spark, tables_dir, "labels").filter(~held_out)
    model = quality.fit_quality(docs, labels)
    return (quality.score_quality(docs, model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted"))


def cycled_targets(rows: DataFrame, most: float = 3) -> tuple[dict, dict]:
    """Words of each source in ``rows (source, size)`` and its target, by weights 1, 2, 3 in turn.

    Sources are taken in code-point order, a missing name last.
    """
    sizes = {r.source: r.words for r in rows.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    return sizes, mixing.share_by_weight(sizes, {s: 1 + i % 3 for i, s in enumerate(order)}, most)


def mixed_by_source(docs: DataFrame) -> tuple[DataFrame, dict, dict]:
    """The mix of ``docs (doc_id, text, source)`` with each source's size and target in words."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = saved(docs.select("doc_id", "source", words.alias("size")), "mix_sizes")
    sizes, targets = cycled_targets(rows)
    return mixing.mix_documents(rows.select("doc_id", F.array("source").alias("sources"), "size"), targets), sizes, targets


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a training mix takes of each document, next to its source's size and target."""
    taken, sizes, targets = mixed_by_source(table(spark, tables_dir, "documents"))
    totals = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double")
    known = taken.withColumn("source", F.col("sources")[0])
    return (known.join(F.broadcast(totals), known["source"].eqNullSafe(totals["source"]))
            .select("doc_id", "size", "source_size", "target", "taken"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document quotes by ten words or more, and how many words they cover."""
    found = decontaminate.find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"), "longest")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: fingerprints of 4-word shingles, 4 differing bits at most."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document in 50-word passages that an earlier document also has, and a digest of the rest."""
    cut = passages.remove_repeated_passages(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document that overlap an earlier one, and a digest of the text without them."""
    cut = lines.remove_shared_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "lines_before", "lines_removed",
                      F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = pages.extract_main_text(table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts and a digest of those with a known pattern, and the list of all."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents"))
    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "opaque")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or quotes, and where it names them."""
    found = licenses.find_licenses(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
                        F.array_join("name_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of byte-level BPE tokens of each document, with digests of their ids and of the text decoded from them."""
    coded = byte_pairs.decode_ids(byte_pairs.encode_texts(table(spark, tables_dir, "documents")))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
