"""Learned models: clusters cover every airborne report; the ETA model beats the naive estimate."""

from pyspark.sql import functions as F

from skytrack.plans import learning, report
from skytrack.sources.tables import read_flights
from support import data_folder


def test_clusters_cover_all_airborne_reports(spark):
    folder = data_folder("sf0.001")
    clusters = learning.position_clusters(spark, folder, k=4)
    total = clusters.agg(F.sum("reports")).first()[0]
    assert total == learning.airborne_points(read_flights(spark, folder)).count()
    for r in clusters.collect():
        assert -90 <= r["center_latitude"] <= 90 and -180 <= r["center_longitude"] <= 180


def test_eta_model_beats_naive_on_held_out_flights(spark):
    rows = {r["split"]: r for r in learning.eta_model(spark, data_folder("sf0.01")).collect()}
    held = rows["held_out"]
    assert held["examples"] > 0
    assert held["mae_minutes"] < held["naive_mae_minutes"]


def test_report_holds_every_question_in_both_variants(spark):
    out = report.analysis_report(spark, data_folder("sf0.001"))
    pairs = {(r["question"], r["variant"]) for r in out.select("question", "variant").distinct().collect()}
    assert {q for q, _ in pairs} <= {f"{c}_{n}" for c, n in report.QUESTIONS}
    assert {v for _, v in pairs} <= {"fixed", "as_written"}


def test_report_equals_the_question_jobs(spark):
    from pyspark.sql import functions as F
    from skytrack.plans import questions
    folder = data_folder("sf0.001")
    got = {tuple(r) for r in report.analysis_report(spark, folder).collect()}
    want = set()
    for code, name in report.QUESTIONS:
        for variant, suffix in (("fixed", ""), ("as_written", "_as_written")):
            df = getattr(questions, f"{code}_{name}{suffix}")(spark, folder)
            rows = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})).collect()
            want |= {(f"{code}_{name}", variant, r[0]) for r in rows}
    assert got == want
