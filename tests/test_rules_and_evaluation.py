import datetime as dt
from caregraph.plans import evaluation, evidence


CELLS = "case_id string, side string, row_no long, column_name string, value string"
CASES = ("case_id string, question string, result_type string, "
         "expected_scalars array<struct<name:string,value:double>>, use_precision boolean, skip boolean, "
         "judge_reply string, seconds double, error string")


def test_set_scores(spark):
    cells = spark.createDataFrame([("c", "truth", 0, "x", v) for v in "abc"] +
                                  [("c", "candidate", 0, "x", v) for v in "bcde"] +
                                  [("e", "truth", 0, "x", None)], CELLS)
    cases = spark.createDataFrame([("c", "q", "set", None, False, False, None, 1.0, None),
                                   ("e", "q", "ordered_list", None, True, False, None, None, None)], CASES)
    sm = {r.case_id: tuple(r)[1:] for r in evaluation.set_match(cases, cells).collect()}
    assert sm == {"c": (1, 2, False), "e": (0, 0, True)}
    rec = {r.case_id: r.recall for r in evaluation.result_recall(cases, cells).collect()}
    pre = {r.case_id: r.precision for r in evaluation.result_precision(cases, cells).collect()}
    assert rec == {"c": 2 / 3, "e": 1.0} and pre == {"c": 0.5, "e": 0.0}


def test_scalar_match_reads_numbers_in_first_row(spark):
    cells = spark.createDataFrame([("s", "candidate", 3, "n", "238.0"), ("s", "candidate", 3, "m", "x"),
                                   ("s", "candidate", 5, "n", "7"), ("t", "candidate", 1, "n", "7")], CELLS)
    exp = [{"name": "n", "value": 238.0}]
    cases = spark.createDataFrame([("s", "q", "scalar", exp, False, False, None, None, None),
                                   ("t", "q", "scalar", [{"name": "n", "value": 238.0}], False, False, None, None, None),
                                   ("u", "q", "scalar", None, False, False, None, None, None)], CASES)
    out = {r.case_id: r.passed for r in evaluation.scalar_match(cases, cells).collect()}
    assert out == {"s": True, "t": False, "u": False}


def test_judge_verdicts(spark):
    # Judge replies below are made up for the test.
    replies = ['```json\n{"equivalent": true, "score": 95, "reason": "same"}\n```', '{"equivalent": false, "score": 40}',
               "The answers match.", None, "[1, 2]"]
    df = spark.createDataFrame([(r,) for r in replies], "reply string")
    got = [tuple(r[0]) for r in df.select(evaluation.parse_verdict(df["reply"])).collect()]
    assert got == [(True, 95.0), (False, 40.0), (False, 0.0), (False, 0.0), (False, 0.0)]


def test_question_splitter_replies(spark):
    # Splitter replies below are made up for the test.
    dec = spark.createDataFrame([("r1", "sub: A?\r\n  \n1. B\nSINGLE x\nSub:  C "), ("r2", "Single"), ("r2", "Single")],
                                "request_id string, reply string")
    req = spark.createDataFrame([("r2", 2, "k", "later"), ("r2", 1, "k", "whole question")],
                                "request_id string, part_no int, kind string, question string")
    out = sorted(map(tuple, evidence.expand_subquestions(dec, req).collect()))
    assert out == [("r1", 1, "A?"), ("r1", 2, "1. B"), ("r1", 3, "C"), ("r2", 1, "whole question")]


def lineage_log(spark, recs):
    ts = dt.datetime(2150, 1, 1)
    return spark.createDataFrame([(t, "DERIVATION", s, d, "l", "s", ts, 1, 0) for t, s, d in recs],
                                 "transformation_id string, transform_type string, source_fields array<string>, "
                                 "target_fields array<string>, logic string, script_ref string, timestamp timestamp_ntz, "
                                 "records_affected long, records_rejected long")
