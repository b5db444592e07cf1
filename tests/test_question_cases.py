"""The eight questions on small made-up tables: where the fixed and as-written answers part."""

import math
import os

import pytest

from skytrack.plans import questions
from skytrack.schemas import FLIGHTS_TABLE

ZONES = [(0, "west", None, 60.0, -30.0, -60.0, 5.0), (1, "east", None, 60.0, 5.0, -60.0, 60.0)]
AIRPORTS = [  # made-up airports on the equator
    ("Alpha", "AAA", "XAAA", "10", "0", "0"), ("Bravo", "BBB", "XBBB", "10", "0", "0.9"),
    ("Charlie", "CCC", "XCCC", "10", "0", "5.4"), ("Delta", "DDD", "XDDD", "10", "0", "-20"),
]


def _flight(fid, t, on_ground, origin="AAA", dest="BBB", airline="A1", icao="AAL", model="M1"):
    return (fid, "ABCDEF", "0.5", "0.5", "90", "30000" if on_ground == "0" else "0", "400", model,
            "R-1", t, origin, dest, "A1123", airline, on_ground, "0", "CALL", icao, 2026, 3, 2, 1)


def _folder(spark, scratch, flights, airports=AIRPORTS):
    spark.createDataFrame(flights, FLIGHTS_TABLE).write.parquet(os.path.join(scratch, "flights.parquet"))
    spark.createDataFrame(airports, "name string, iata string, icao string, altitude string, "
                          "latitude string, longitude string").write.parquet(os.path.join(scratch, "airports.parquet"))
    spark.createDataFrame(ZONES, "zone_ord int, zone string, subzone string, tl_y double, tl_x double, "
                          "br_y double, br_x double").write.parquet(os.path.join(scratch, "zones.parquet"))
    return scratch


def _km(lon1, lon2):
    h = math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return int(6371.0 * 2 * math.atan2(math.sqrt(h), math.sqrt(1 - h)))


def test_landed_flight_no_longer_counts(spark, scratch):
    # Airborne twice, then on the ground.
    folder = _folder(spark, scratch, [_flight("F1", 100, "0"), _flight("F1", 160, "0"),
                                      _flight("F1", 220, "1")])
    assert questions.q1_top_airline(spark, folder).collect() == []
    assert [tuple(r) for r in questions.q1_top_airline_as_written(spark, folder).collect()] == [("AAL", 2)]


def test_mean_distance_counts_each_flight_once(spark, scratch):
    near, far = _km(0, 0.9), _km(0, 5.4)
    rows = [_flight("F1", 100, "0", dest="BBB"), _flight("F1", 160, "1", dest="BBB"),
            _flight("F2", 100, "0", dest="CCC")]
    folder = _folder(spark, scratch, rows)
    fixed = questions.q5_mean_distance(spark, folder).collect()
    assert [r["origin_continent"] for r in fixed] == ["west"]
    assert math.isclose(fixed[0]["avg_distance_km"], (near + far) / 2)
    written = questions.q5_mean_distance_as_written(spark, folder).collect()
    # Two distinct observations of F1 pair with its two rows: 4 pairs at `near`, 1 at `far`.
    assert len(written) == 1 and math.isclose(written[0]["avg_distance_km"], (4 * near + far) / 5)


def test_mean_distance_of_a_busy_flight_id(spark, scratch):
    rows = [_flight("F1", t, "0", dest="DDD") for t in range(500)]
    folder = _folder(spark, scratch, rows, [AIRPORTS[0], AIRPORTS[3]] * 400)
    found = questions.q5_mean_distance_as_written(spark, folder).collect()
    assert [r["avg_distance_km"] for r in found] == [_km(0, -20)]


def test_repeated_airports_do_not_multiply_reports(spark, scratch):
    rows = [_flight(f"F{i}", 100 + i, "1", dest="DDD") for i in range(50)]
    folder = _folder(spark, scratch, rows, [AIRPORTS[0], AIRPORTS[3]] * 3000)
    # With 3,000 rows per airport, pairs of rows would be 450 million.
    for question, flight in ((questions.q3_longest_route_as_written, "F0"),
                             (questions.q4_latest_report_as_written, "F49")):
        assert [(r["id"], r["distance"]) for r in question(spark, folder).collect()] == [(flight, _km(0, -20))]


def test_null_model_wins_only_as_written(spark, scratch):
    rows = [_flight(f"N{i}", 100, "0", model="N/A") for i in range(3)]
    rows += [_flight("M1", 100, "0", model="ZZ9"), _flight("M2", 100, "0", model="ZZ9")]
    folder = _folder(spark, scratch, rows)
    assert [tuple(r) for r in questions.q7_top_aircraft(spark, folder).collect()] == [("ZZ9", 2)]
    assert [tuple(r) for r in questions.q7_top_aircraft_as_written(spark, folder).collect()] == [(None, 3)]


def test_ties(spark, scratch):
    rows = [_flight("F1", 100, "0", airline="B2", icao="BBL", dest="BBB"),
            _flight("F2", 100, "0", airline="A1", icao="AAL", dest="BBB")]
    folder = _folder(spark, scratch, rows)
    leaders = sorted(tuple(r) for r in questions.q1_top_airline(spark, folder).collect())
    assert leaders == [("AAL", 1), ("BBL", 1)]
    # AAA and BBB both lie in the west box: a regional route; the lower code leads.
    regional = [tuple(r) for r in questions.q2_regional_leader(spark, folder).collect()]
    assert regional == [("west", "A1", 1)]


@pytest.mark.parametrize("name", [n for n in dir(questions) if n[:1] == "q" and n[1:2].isdigit()])
def test_empty_flights_give_empty_answers(spark, scratch, name):
    folder = _folder(spark, scratch, [])
    df = getattr(questions, name)(spark, folder)
    assert df.collect() == [] and len(df.columns) >= 2
