"""Plan shape: native expressions only, partition pruning, broadcast lookups."""

import contextlib
import io

from skytrack.plans import landed, questions
from skytrack.sources.tables import read_flights
from support import data_folder


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_questions_run_without_python_udfs(spark):
    folder = data_folder("sf0.001")
    for name in ["q1_top_airline", "q2_regional_leader", "q3_longest_route", "q5_mean_distance",
                 "q6_mean_time_as_written", "q8_top_models"]:
        plan = _plan(getattr(questions, name)(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_hour_range_prunes_partitions(spark, scratch):
    flights = read_flights(spark, data_folder("sf0.001"))
    flights.write.partitionBy("year", "month", "day", "hour").parquet(f"{scratch}/flights.parquet")
    df = landed.flights_in_hours(spark, scratch, "2026-03-02T06:00:00", "2026-03-02T18:00:00")
    plan = _plan(df)
    assert "PartitionFilters: [((year" in plan
    hours = {(r["day"], r["hour"]) for r in df.select("day", "hour").distinct().collect()}
    assert hours and all(d == 2 and 6 <= h < 18 for d, h in hours)


def test_airport_lookups_are_broadcast(spark):
    df = questions.q3_longest_route(spark, data_folder("sf0.001"))
    df.collect()
    assert "BroadcastHashJoin" in _plan(df)
