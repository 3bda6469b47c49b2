"""Evidence retrieval for a whole table of requests in one job.

A request part names a question kind and its parameters. ``batch_retrieve`` runs every kind once
over all parts of that kind (one plan per kind, whatever the number of requests) and returns
each part's rows as JSON. The evidence functions return the nodes and edges behind the answers,
captions for display, and bounded text contexts for answer writing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregraph.functions.text import prefixed_id, strip, truncate_text
from caregraph.operators.rows import keep_first, top_per_group
from caregraph.operators.search import contains_join
from caregraph.plans import cohorts
from caregraph.plans.graph import Graph
from caregraph.sources.storage import cut_lineage

KEY = cohorts.KEY
DEFAULT_ROW_LIMIT = 20
PATIENT_KINDS = ("admission_count", "outlier_lab_count", "flagged_lab_count", "patient_summary",
                 "patient_diagnoses", "patient_medications")


def request_parts(requests: DataFrame) -> DataFrame:
    """One row per (request_id, part_no); retried parts are verbatim copies and count once."""
    return requests.dropDuplicates(KEY)


def batch_retrieve(g: Graph, requests: DataFrame, kinds=None) -> DataFrame:
    """``request_id, part_no, row_no, result, error`` for every part of every request.

    Rows keep the question's own order (ties by all columns), numbered from 1. ``row_limit`` says how
    many a part gets, instead of the question's own limit, which holds when it is null (20 if the
    question has none). A kind with no question gives one row with
    ``row_no`` 0 and an error. Parts that ask the same with the same parameters are answered once.
    """
    kinds = kinds or cohorts.BATCHED
    parts = request_parts(requests)
    asked = F.to_json(F.struct("subject_id", "hadm_id", "term"))
    own = F.create_map(*[F.lit(x) for pair in cohorts.OWN_LIMITS.items() for x in pair])[F.col("kind")]
    limits = parts.select(F.col("kind").alias("_kind"), asked.alias("_asked"), *KEY,
                          F.coalesce("row_limit", own, F.lit(DEFAULT_ROW_LIMIT)).alias("_limit"))
    most = {r.kind: r.most or 0 for r in parts.filter(F.col("kind").isin(*cohorts.OWN_LIMITS)).groupBy("kind").agg(F.max("row_limit").alias("most")).collect()}
    outs = []
    for kind, fn in kinds.items():
        params = (parts.filter(F.col("kind") == kind)
                  .select(asked.alias("request_id"), F.lit(1).alias("part_no"), "subject_id", "hadm_id", "term").distinct())
        limit = cohorts.OWN_LIMITS.get(kind)
        ans = fn(g, params, max(limit, most.get(kind, 0))) if limit else fn(g, params)
        cols = [c for c in ans.columns if c not in (*KEY, "_ord")]
        order = [F.col("_ord")] + [F.col(c) for c in cols if not dict(ans.dtypes)[c].startswith("array")]
        ranked = ans.withColumn("row_no", F.row_number().over(Window.partitionBy(*KEY).orderBy(*order)))
        result = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
        outs.append(ranked.select(F.lit(kind).alias("_kind"), F.col("request_id").alias("_asked"),
                                  F.col("row_no").cast("int"), result.alias("result"),
                                  F.lit(None).cast("string").alias("error")))
    unknown = parts.filter(~F.coalesce(F.col("kind").isin(*kinds), F.lit(False))).select(
        *KEY, F.lit(0).alias("row_no"), F.lit(None).cast("string").alias("result"),
        F.concat(F.lit("unknown question kind: "), F.coalesce("kind", F.lit("null"))).alias("error"))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    out = out.join(limits, ["_kind", "_asked"]).filter(F.col("row_no") <= F.col("_limit"))
    return out.select(*KEY, "row_no", "result", "error").unionByName(unknown)


# ---------------------------------------------------------------- node and edge catalogs

def _props(df: DataFrame, skip: tuple[str, ...]) -> Column:
    """Non-null properties of a graph element as ``map<string,string>``."""
    cols = [c for c in df.columns if c not in skip]
    if not cols:
        return F.create_map().cast("map<string,string>")
    m = F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c).cast("string"))])
    return F.map_filter(m, lambda k, v: v.isNotNull())


def node_catalog(g: Graph) -> DataFrame:
    """Every node as ``id, label, properties``."""
    out = None
    for label, df in g.nodes.items():
        part = df.select("id", F.lit(label).alias("label"), _props(df, ("id",)).alias("properties"))
        out = part if out is None else out.unionByName(part)
    return out


def edge_catalog(g: Graph) -> DataFrame:
    """Every edge as ``edge_id, type, src, dst, properties``."""
    out = None
    for etype, df in g.edges.items():
        part = df.select("edge_id", F.lit(etype).alias("type"), "src", "dst",
                         _props(df, ("edge_id", "src", "dst")).alias("properties"))
        out = part if out is None else out.unionByName(part)
    return out


def node_captions(g: Graph) -> DataFrame:
    """Short display caption per node, cut to 37 characters plus '...' when over 40."""
    out = None
    n = g.nodes
    p = n["Patient"]
    age_ok = F.col("anchorAge").isNotNull() & (F.col("anchorAge") != 0)
    with_gender = F.coalesce(F.col("gender"), F.lit("")) != ""
    suffix = (F.when(age_ok & with_gender, F.format_string(" (%s, %sy)", F.col("gender"), F.col("anchorAge")))
              .when(age_ok, F.format_string(" (age %s)", F.col("anchorAge"))).otherwise(""))
    parts = [p.select("id", F.lit("Patient").alias("label"),
                      F.concat(F.lit("Patient "), F.col("subjectId").cast("string"), suffix).alias("caption"))]
    a = n["Admission"]
    date = F.coalesce(F.date_format("admitTime", "yyyy-MM-dd"), F.lit("unknown"))
    kind = F.when(F.coalesce(F.col("admissionType"), F.lit("")) != "",
                  F.concat(F.lit(" ("), F.col("admissionType"), F.lit(")"))).otherwise("")
    parts.append(a.select("id", F.lit("Admission").alias("label"),
                          F.concat(F.lit("Admission "), date, kind).alias("caption")))
    parts.append(n["Medication"].select("id", F.lit("Medication").alias("label"),
                                        F.coalesce("drugName", "id").alias("caption")))
    parts.append(n["Diagnosis"].select("id", F.lit("Diagnosis").alias("label"),
                                       F.coalesce("icdTitle", "icdCode", "id").alias("caption")))
    parts.append(n["LabTest"].select("id", F.lit("LabTest").alias("label"),
                                     F.coalesce("label", "category", "id").alias("caption")))
    parts.append(n["ICD_Category"].select("id", F.lit("ICD_Category").alias("label"),
                                          F.coalesce("title", "code", "id").alias("caption")))
    for part in parts:
        out = part if out is None else out.unionByName(part)
    return out.select("id", "label", short_caption(F.col("caption")).alias("caption"))


def short_caption(caption: Column) -> Column:
    """A caption of at most 40 characters: longer ones keep their first 37 and get '...'."""
    return F.when(F.length(caption) > 40, F.concat(F.substring(caption, 1, 37), F.lit("..."))).otherwise(caption)


# ---------------------------------------------------------------- evidence of answers

def _patient_parts(g: Graph, requests: DataFrame) -> DataFrame:
    """(key, patient) of patient-question parts whose Patient node exists."""
    parts = request_parts(requests).filter(F.col("kind").isin(*PATIENT_KINDS))
    asked = parts.select(*KEY, F.concat(F.lit("p_"), F.col("subject_id").cast("string")).alias("patient"))
    return asked.join(g.nodes["Patient"].select(F.col("id").alias("patient")), "patient", "left_semi")


def _hop(g: Graph, etype: str, start: str, end: str) -> DataFrame:
    """Edges of one type as ``edge`` and their two ends by the given names."""
    return g.edges[etype].select(F.col("edge_id").alias("edge"), F.col("src").alias(start), F.col("dst").alias(end))


def _some(paths: DataFrame, most: int) -> DataFrame:
    return top_per_group(paths, KEY, [F.col("edges"), F.col("nodes")], most, "path_no")


def _extended(paths: DataFrame, hop: DataFrame, at: str, end: str) -> DataFrame:
    """Each path joined with every hop at its node ``at``; ``end`` becomes a column and a node of the path."""
    others = [c for c in paths.columns if c not in (at, "nodes", "edges")]
    return paths.join(hop, at).select(*others, at, end, F.concat("nodes", F.array(end)).alias("nodes"),
                                      F.concat("edges", F.array("edge")).alias("edges"))


def _ended(paths: DataFrame, last: DataFrame, most: int) -> DataFrame:
    """Paths to a stay, extended by ``last (edge, stay, end)``. Only ``most`` of those that can be extended
    are, so a stay or patient with very many edges isn't expanded for every path."""
    some = _some(paths.join(last, "stay", "left_semi"), most).drop("path_no")
    return _extended(some, last, "stay", "end").select(*KEY, "nodes", "edges")


def _general_paths(g: Graph, kind: str, most: int) -> DataFrame:
    """The first paths, as ``nodes, edges``, of a question that has no parameters."""
    coded, grouped = g.edges["HAS_DIAGNOSIS"], _hop(g, "BELONGS_TO_CATEGORY", "diagnosis", "category")
    if kind == "top_categories":
        paths = grouped.select(F.array("diagnosis", "category").alias("nodes"), F.array("edge").alias("edges"))
        return paths.orderBy("edges").limit(most)
    if kind == "age_by_primary_category":
        coded = coded.filter("seqNum = 1").join(_hop(g, "HAD_ADMISSION", "patient", "src").select("src"), "src", "left_semi")
    first = coded.orderBy("edge_id").limit(most).select(
        F.col("src").alias("stay"), F.col("dst").alias("diagnosis"), F.array("src", "dst").alias("nodes"), F.array("edge_id").alias("edges"))
    if kind == "age_by_primary_category":
        first = _extended(first, _hop(g, "HAD_ADMISSION", "patient", "stay"), "stay", "patient")
        first = _extended(first, grouped, "diagnosis", "category")
    return first.select("nodes", "edges").orderBy("edges").limit(most)


def evidence_paths(g: Graph, requests: DataFrame, max_paths: int = 30) -> DataFrame:
    """Up to ``max_paths`` path rows per request part, before any aggregation, as arrays of node
    ids and edge ids, numbered from 1. Each question kind walks its own pattern:

    * patient questions: Patient -> stay, then the diagnoses, drugs or marked lab results asked for;
    * condition questions: matching category <- diagnosis <- stay, then the stay's drugs or abnormal
      labs, and its Patient where the question starts from one;
    * the drug profile: matching drug <- stay <- Patient, then the stay's diagnoses;
    * a search: the matching nodes alone; questions without parameters: the first paths they count.

    Parts that ask the same with the same parameters share one search.
    """
    asked = F.to_json(F.struct("kind", "subject_id", "hadm_id", "term")).alias("_asked")
    parts = request_parts(requests).select(*KEY, "kind", "subject_id", "hadm_id", "term", asked)
    one = cut_lineage(parts.groupBy("_asked", "kind", "subject_id", "hadm_id", "term").agg(F.min(F.struct(*KEY)).alias("_key"))
                      .select("_key.*", "_asked", "kind", "subject_id", "hadm_id", "term"))

    had = _hop(g, "HAD_ADMISSION", "patient", "stay")
    diagnoses = _hop(g, "HAS_DIAGNOSIS", "stay", "end")
    drugs = _hop(g, "HAS_PRESCRIPTION", "stay", "end")
    meds = g.nodes["Medication"]
    formulary = drugs.join(meds.filter(cohorts.in_formulary(F.col("drugName"))).select(F.col("id").alias("end")), "end", "left_semi")
    labs = g.edges["HAS_LAB_RESULT"].select(F.col("edge_id").alias("edge"), F.col("src").alias("stay"), F.col("dst").alias("end"), "flag", "outlier")
    abnormal, outliers = (labs.filter(rule).select("edge", "stay", "end") for rule in ("flag = 'abnormal'", "outlier"))

    patients = one.filter(F.col("kind").isin(*PATIENT_KINDS, "admission_diagnoses")).select(
        *KEY, "kind", "hadm_id", prefixed_id("p_", "subject_id").alias("patient"))
    stays = _extended(patients.withColumns({"nodes": F.array("patient"), "edges": F.array().cast("array<string>")}), had, "patient", "stay")
    stays = stays.filter((F.col("kind") != "admission_diagnoses") | F.col("hadm_id").isNull()
                         | (F.col("stay") == prefixed_id("a_", "hadm_id")))
    paths = [stays.filter("kind = 'admission_count'").select(*KEY, "nodes", "edges")]
    for kinds, last in ((("patient_diagnoses", "admission_diagnoses", "patient_summary"), diagnoses), (("patient_medications",), drugs),
                        (("outlier_lab_count",), outliers), (("flagged_lab_count",), abnormal)):
        paths.append(_ended(stays.filter(F.col("kind").isin(*kinds)), last, max_paths))

    coded = _hop(g, "HAS_DIAGNOSIS", "stay", "diagnosis")
    for kind, last in (("formulary_drugs_for_condition", formulary), ("drugs_for_condition", drugs), ("top_abnormal_labs_for_condition", abnormal)):
        found = cohorts.matching_categories(g, one.filter(F.col("kind") == kind)).withColumns(
            {"nodes": F.array("category"), "edges": F.array().cast("array<string>")})
        found = _extended(found, _hop(g, "BELONGS_TO_CATEGORY", "diagnosis", "category"), "category", "diagnosis")
        found = _extended(found, coded, "diagnosis", "stay")
        if kind != "formulary_drugs_for_condition":
            found = _extended(found, had, "stay", "patient")
        paths.append(_ended(found, last, max_paths))

    named = contains_join(one.filter("kind = 'drug_cohort_profile'").select(*KEY, "term"), "term",
                          meds.select(F.col("id").alias("end"), "drugName"), "drugName", ignore_case=False)
    given = _extended(named.select(*KEY, "end", F.array("end").alias("nodes"), F.array().cast("array<string>").alias("edges")), drugs, "end", "stay")
    paths.append(_ended(_extended(given.drop("end"), had, "stay", "patient"), diagnoses, max_paths))

    searched = cohorts.search_conditions(g, one.filter("kind = 'search_conditions'"))
    paths.append(searched.select(*KEY, F.array("node_id").alias("nodes"), F.array().cast("array<string>").alias("edges")))
    for kind in cohorts.ORDERS:
        first = _general_paths(g, kind, max_paths).withColumn("kind", F.lit(kind))
        paths.append(one.select(*KEY, "kind").join(F.broadcast(first), "kind").select(*KEY, "nodes", "edges"))

    found = _some(reduce(DataFrame.unionByName, paths), max_paths)
    return found.join(one.select(*KEY, "_asked"), KEY).drop(*KEY).join(parts.select(*KEY, "_asked"), "_asked").select(
        *KEY, "nodes", "edges", "path_no")


def evidence_subgraph(g: Graph, requests: DataFrame, max_paths: int = 30) -> DataFrame:
    """Distinct nodes and edges, with properties, of each part's first path rows:
    ``request_id, part_no, element, id, label, src, dst, properties``."""
    paths = evidence_paths(g, requests, max_paths)
    nodes = paths.select(*KEY, F.explode("nodes").alias("id")).distinct().join(node_catalog(g), "id")
    edges = paths.select(*KEY, F.explode("edges").alias("edge_id")).distinct().join(edge_catalog(g), "edge_id")
    return (nodes.select(*KEY, F.lit("node").alias("element"), "id", "label", F.lit(None).cast("string").alias("src"),
                         F.lit(None).cast("string").alias("dst"), "properties")
            .unionByName(edges.select(*KEY, F.lit("edge").alias("element"), F.col("edge_id").alias("id"),
                                      F.col("type").alias("label"), "src", "dst", "properties")))


def patient_neighbourhoods(g: Graph, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For each distinct patient of a patient question: its node set and the edges inside it.

    Node set: the patient, its stays, every node one edge from those stays and the categories of
    those diagnoses. Edges: HAD_ADMISSION of the patient, every edge out of its stays, and the
    category edges of its diagnoses; all lie inside the set, and no other edge can (other
    patients' stays are not in it).
    """
    people = _patient_parts(g, requests).select("patient").distinct()
    had = g.edges["HAD_ADMISSION"].select("edge_id", F.col("src").alias("patient"), F.col("dst").alias("stay"))
    stays = people.join(had, "patient")
    out_edges = None
    for etype in ("HAS_DIAGNOSIS", "HAS_LAB_RESULT", "HAS_PRESCRIPTION"):
        e = g.edges[etype].select("edge_id", F.col("src").alias("stay"), F.col("dst").alias("node"),
                                  F.lit(etype).alias("type"))
        part = stays.select("patient", "stay").join(e, "stay")
        out_edges = part if out_edges is None else out_edges.unionByName(part)
    diags = out_edges.filter(F.col("type") == "HAS_DIAGNOSIS").select("patient", F.col("node").alias("diagnosis")).distinct()
    bc = g.edges["BELONGS_TO_CATEGORY"].select("edge_id", F.col("src").alias("diagnosis"), F.col("dst").alias("node"))
    cat_edges = diags.join(bc, "diagnosis")
    edges = (stays.select("patient", "edge_id", F.lit("HAD_ADMISSION").alias("type"))
             .unionByName(out_edges.select("patient", "edge_id", "type"))
             .unionByName(cat_edges.select("patient", "edge_id", F.lit("BELONGS_TO_CATEGORY").alias("type"))))
    labels = {"HAS_DIAGNOSIS": "Diagnosis", "HAS_LAB_RESULT": "LabTest", "HAS_PRESCRIPTION": "Medication"}
    lab_of = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    nodes = (people.select("patient", F.col("patient").alias("node"), F.lit("Patient").alias("label"))
             .unionByName(stays.select("patient", F.col("stay").alias("node"), F.lit("Admission").alias("label")))
             .unionByName(out_edges.select("patient", "node", lab_of[F.col("type")].alias("label")))
             .unionByName(cat_edges.select("patient", "node", F.lit("ICD_Category").alias("label")))
             .distinct())
    return nodes, edges


def induced_subgraph(g: Graph, requests: DataFrame) -> DataFrame:
    """``subject_id, edge_id, type`` of the edges inside each requested patient's neighbourhood."""
    _, edges = patient_neighbourhoods(g, requests)
    sid = F.substring_index(F.col("patient"), "_", -1).cast("bigint")
    return edges.select(sid.alias("subject_id"), "edge_id", "type").distinct()


def subgraph_summary(g: Graph, requests: DataFrame) -> DataFrame:
    """Node count, edge count and sorted labels of each requested patient's neighbourhood."""
    nodes, edges = patient_neighbourhoods(g, requests)
    n = nodes.groupBy("patient").agg(F.count(F.lit(1)).alias("nodes"),
                                     F.sort_array(F.collect_set("label")).alias("labels"))
    e = edges.select("patient", "edge_id").distinct().groupBy("patient").agg(F.count(F.lit(1)).alias("edges"))
    out = n.join(e, "patient", "left")
    sid = F.substring_index(F.col("patient"), "_", -1).cast("bigint")
    return out.select(sid.alias("subject_id"), F.col("nodes").cast("bigint"),
                      F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"), "labels")


def merge_subgraphs(g: Graph, requests: DataFrame) -> DataFrame:
    """Merge each request's per-part evidence (patient node, its stays and the HAD_ADMISSION edges
    between them) by element id: first part containing it and number of parts."""
    parts = _patient_parts(g, requests)
    had = g.edges["HAD_ADMISSION"].select("edge_id", F.col("src").alias("patient"), F.col("dst").alias("stay"))
    reached = parts.join(had, "patient")
    elements = (parts.select(*KEY, F.lit("node").alias("element"), F.col("patient").alias("element_id"))
                .unionByName(reached.select(*KEY, F.lit("node").alias("element"), F.col("stay").alias("element_id")))
                .unionByName(reached.select(*KEY, F.lit("edge").alias("element"), F.col("edge_id").alias("element_id"))))
    return elements.groupBy("request_id", "element", "element_id").agg(
        F.min("part_no").cast("int").alias("first_part"), F.count_distinct("part_no").alias("parts")).select(
        "request_id", "element", "element_id", "first_part", F.col("parts").cast("bigint"))


def evidence_context(retrieved: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request's rows as bounded text: one part shows 50 rows cut at 3,000 characters;
    several parts show 30 rows each, cut at 1,500, under a numbered sub-question header."""
    parts = request_parts(requests).select(*KEY, "question")
    n_parts = parts.groupBy("request_id").agg(F.count(F.lit(1)).alias("parts"))
    rows = retrieved.join(n_parts, "request_id")
    shown = F.when(F.col("parts") == 1, 50).otherwise(30)
    row_text = F.coalesce(F.col("result"), F.to_json(F.struct(F.col("error").alias("error"))))
    kept = rows.filter((F.col("row_no") <= shown) & (F.col("row_no") >= 0))
    per_part = kept.groupBy(*KEY, "parts").agg(
        F.count(F.lit(1)).alias("rows_shown"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("row_no", row_text.alias("t")))),
                                 lambda s: s["t"]), ",").alias("_body"))
    per_part = parts.join(n_parts, "request_id").join(per_part.drop("parts"), KEY, "left")
    text = F.concat(F.lit("["), F.coalesce("_body", F.lit("")), F.lit("]"))
    single = truncate_text(text, 3000, "... (truncated)")
    multi = F.concat(F.lit("\n--- Sub-question "), F.col("_k").cast("string"), F.lit(": "),
                     F.coalesce("question", F.lit("")), F.lit(" ---\nResults: "),
                     truncate_text(text, 1500, "... (truncated)"), F.lit("\n"))
    per_part = per_part.withColumn("_k", F.row_number().over(Window.partitionBy("request_id").orderBy("part_no")))
    per_part = per_part.withColumn("_text", F.when(F.col("parts") == 1, single).otherwise(multi))
    out = per_part.groupBy("request_id", "parts").agg(
        F.sum(F.coalesce("rows_shown", F.lit(0))).cast("bigint").alias("rows_shown"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part_no", "_text"))), lambda s: s["_text"]),
                     "").alias("context"))
    return out.select("request_id", F.col("parts").cast("int"), "rows_shown", "context")


def expand_subquestions(decompositions: DataFrame, requests: DataFrame) -> DataFrame:
    """Question-splitter replies as numbered parts.

    Lines are split on LF (a CR before it is dropped) and trimmed; empty lines and lines starting
    with SINGLE (any case) are dropped; a leading ``SUB:`` (any case) is removed and the rest
    trimmed. A reply with no remaining line gives one part: the request's own first question.
    """
    replies = decompositions.select("request_id", "reply").distinct()
    lines = replies.select("request_id", F.posexplode(F.split(F.col("reply"), "\n")).alias("pos", "line"))
    lines = lines.withColumn("line", strip(F.regexp_replace("line", "\r$", "")))
    kept = lines.filter((F.col("line") != "") & ~F.upper(F.col("line")).startswith("SINGLE"))
    kept = kept.withColumn("question", strip(F.regexp_replace("line", r"(?i)^SUB:", "")))
    numbered = kept.withColumn("part_no", F.row_number().over(Window.partitionBy("request_id").orderBy("pos")))
    firsts = keep_first(request_parts(requests).select("request_id", "part_no", "question")
                        .withColumnRenamed("part_no", "_p"), ["request_id"], "_p")
    empty = replies.join(numbered.select("request_id"), "request_id", "left_anti").join(
        firsts.select("request_id", F.col("question")), "request_id", "left")
    return (numbered.select("request_id", F.col("part_no").cast("int"), "question")
            .unionByName(empty.select("request_id", F.lit(1).alias("part_no"), "question")))
