"""What occurs together more often than chance: conditions of a patient, and drugs and conditions of a stay.

Each patient or stay first holds its distinct conditions and drugs as arrays, whose length the code
and drug vocabularies bound. Pairs are made from the arrays and counted inside each task, so neither
edges nor repeats of a code are ever paired. A long array is cut into blocks that different tasks pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.plans.cohorts import in_formulary
from caregraph.plans.graph import Graph, graph_sql


def stay_conditions(g: Graph) -> DataFrame:
    """``stay, condition`` for each category title of a stay's diagnoses; repeats are possible."""
    titles = g.nodes["ICD_Category"].select(F.col("id").alias("category"), F.col("title").alias("condition"))
    of = g.edges["BELONGS_TO_CATEGORY"].select(F.col("src").alias("diagnosis"), F.col("dst").alias("category")).join(titles, "category")
    coded = g.edges["HAS_DIAGNOSIS"].select(F.col("src").alias("stay"), F.col("dst").alias("diagnosis"))
    return coded.join(of, "diagnosis").select("stay", "condition")


def pair_counts(sets: DataFrame, owner: str, left: str, right: str, ordered: bool = False, block: int = 200) -> DataFrame:
    """``a, b, n``: in how many rows of ``sets`` the array ``left`` holds ``a`` and the array ``right`` holds ``b``.

    With ``ordered``, only pairs in which ``a`` sorts before ``b``. A task pairs ``block`` items of ``left`` at a time.
    """
    blocks = sets.filter((F.size(left) > 0) & (F.size(right) > 0)).select(
        owner, left, F.col(right).alias("_others"), F.explode(F.sequence(F.lit(0), F.floor((F.size(left) - 1) / block).cast("int"))).alias("_block"))
    own = F.slice(F.col(left), F.col("_block") * block + 1, F.lit(block))
    some = blocks.select(owner, "_block", own.alias("_own"), "_others").repartition(owner, "_block")
    firsts = some.select(F.explode("_own").alias("a"), "_others")
    others = F.filter("_others", lambda b: b > F.col("a")) if ordered else F.col("_others")
    return firsts.select("a", F.explode(others).alias("b")).groupBy("a", "b").agg(F.count("*").alias("n"))


def item_counts(sets: DataFrame, items: str, name: str, count: str) -> DataFrame:
    """In how many rows the array ``items`` holds each item."""
    return sets.select(F.explode(items).alias(name)).groupBy(name).agg(F.count("*").alias(count))


def comorbid_conditions(g: Graph) -> DataFrame:
    """Pairs of condition titles that patients have, in any of their stays, with the lift over chance.

    ``lift`` is the number of patients with both, divided by the number expected if the two were
    independent among all patients, those without stays included.
    """
    had = g.edges["HAD_ADMISSION"].select(F.col("src").alias("patient"), F.col("dst").alias("stay"))
    held = had.join(stay_conditions(g), "stay").groupBy("patient").agg(F.sort_array(F.collect_set("condition")).alias("conditions"))
    people = g.nodes["Patient"].count()
    pairs = pair_counts(held, "patient", "conditions", "conditions", ordered=True).select(
        F.col("a").alias("condition_a"), F.col("b").alias("condition_b"), F.col("n").alias("patients"))
    out = (pairs.join(item_counts(held, "conditions", "condition_a", "patients_a"), "condition_a")
           .join(item_counts(held, "conditions", "condition_b", "patients_b"), "condition_b"))
    lift = F.col("patients") * F.lit(float(people)) / (F.col("patients_a").cast("double") * F.col("patients_b"))
    return out.select("condition_a", "condition_b", "patients", "patients_a", "patients_b", lift.alias("lift"))


def drug_condition_associations(g: Graph) -> DataFrame:
    """How common each formulary drug is in stays with each condition, and relative to all stays (``lift``)."""
    names = g.nodes["Medication"].filter(in_formulary(F.col("drugName"))).select(F.col("id").alias("medication"), "drugName")
    orders = g.edges["HAS_PRESCRIPTION"].select(F.col("src").alias("stay"), F.col("dst").alias("medication")).distinct()
    drugs = orders.join(names, "medication").groupBy("stay").agg(F.collect_set("drugName").alias("drugs"))
    conditions = stay_conditions(g).groupBy("stay").agg(F.collect_set("condition").alias("conditions"))
    both = conditions.join(drugs, "stay")
    stays = g.nodes["Admission"].count()
    pairs = pair_counts(both, "stay", "drugs", "conditions").select(F.col("b").alias("category"), F.col("a").alias("drugName"), F.col("n").alias("stays"))
    out = (pairs.join(item_counts(conditions, "conditions", "category", "condition_stays"), "category")
           .join(item_counts(drugs, "drugs", "drugName", "drug_stays"), "drugName"))
    share = F.col("stays") / F.col("condition_stays")
    return out.select("category", "drugName", "stays", "condition_stays", "drug_stays", share.alias("share"),
                      (share / (F.col("drug_stays") / F.lit(float(stays)))).alias("lift"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CONDITIONS = """, stay_conditions AS (
  SELECT DISTINCT d.src AS stay, c.title AS condition FROM has_diagnosis_edges d
  JOIN belongs_to_category_edges b ON b.src = d.dst JOIN category_nodes c ON c.id = b.dst)"""

COMORBID_CONDITIONS_SQL = graph_sql(_CONDITIONS + """, held AS (
  SELECT DISTINCT h.src AS patient, s.condition FROM had_admission_edges h JOIN stay_conditions s ON s.stay = h.dst),
each AS (SELECT condition, count(*) AS n FROM held GROUP BY condition)
SELECT a.condition, b.condition, count(*), any_value(x.n), any_value(y.n),
       count(*) * (SELECT count(*) FROM patient_nodes)::DOUBLE / (any_value(x.n) * any_value(y.n))
FROM held a JOIN held b ON a.patient = b.patient AND a.condition < b.condition
JOIN each x ON x.condition = a.condition JOIN each y ON y.condition = b.condition GROUP BY 1, 2""")

DRUG_CONDITION_ASSOCIATIONS_SQL = graph_sql(_CONDITIONS + """, stay_drugs AS (
  SELECT DISTINCT p.src AS stay, m.drugName FROM has_prescription_edges p JOIN medication_nodes m ON m.id = p.dst
  WHERE NOT starts_with(lower(m.drugName), '*nf')),
with_condition AS (SELECT condition, count(*) AS n FROM stay_conditions GROUP BY 1),
with_drug AS (SELECT drugName, count(*) AS n FROM stay_drugs GROUP BY 1)
SELECT c.condition, d.drugName, count(*), any_value(x.n), any_value(y.n), count(*) / any_value(x.n)::DOUBLE,
       count(*) / any_value(x.n)::DOUBLE / (any_value(y.n) / (SELECT count(*) FROM admission_nodes)::DOUBLE)
FROM stay_conditions c JOIN stay_drugs d USING (stay) JOIN with_condition x ON x.condition = c.condition
JOIN with_drug y ON y.drugName = d.drugName GROUP BY 1, 2""")
