"""Movement jobs on made-up flights near the poles, across longitude 180 and with many changes of state."""

import random

import pytest

from skytrack.plans import movements, movements_sql
from skytrack.schemas import FLIGHT_FIELDS, PARTITION_COLUMNS
from support import compare, duckdb_views


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Reports, airports and zones, all invented; one flight has a third of the reports."""
    draw = random.Random(5)
    schema = ", ".join(f"{c} {'int' if c == 'time' else 'string'}" for c in FLIGHT_FIELDS) + ", " + ", ".join(f"{c} int" for c in PARTITION_COLUMNS)
    places = [(0.0, 179.99), (0.0, -179.99), (89.99, 10.0), (89.99, -170.0), (-89.995, 0.0), (51.0, 0.0), (51.0, 0.03)]
    rows = []
    for i in range(900):
        latitude, longitude = draw.choice(places)
        row = dict.fromkeys(FLIGHT_FIELDS) | {
            "id": "busy" if i % 3 == 0 else draw.choice(["f1", "f2", "f3", "N/A", None]), "time": draw.choice([None, *range(0, 9000, 20)]),
            "icao_24bit": draw.choice(["aaaaaa", "bbbbbb", "000000", ""]), "latitude": str(latitude + draw.randrange(5) / 1000),
            "longitude": draw.choice([str(longitude), str(longitude), "NaN", "181.5"]), "altitude": draw.choice(["-10", "0", "999", "1000", "2005.5", "x"]),
            "on_ground": draw.choice(["0", "0", "1", "N/A"]), "origin_airport_iata": draw.choice(["AAA", "BBB", None]),
            "destination_airport_iata": draw.choice(["AAA", "BBB", ""])}
        rows += [tuple(row.values()) + (1970, 1, 1, 0)] * draw.choice([1, 1, 2])
    path = str(tmp_path_factory.mktemp("movements"))
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/all")
    spark.createDataFrame([("a", c, c, "0", str(y), str(x)) for c, y, x in (("AAA", 0.0, 180.0), ("BBB", 0.0, -180.0), ("CCC", 51.0, 0.01), ("DDD", 89.99, 100.0))],
                          "name string, iata string, icao string, altitude string, latitude string, longitude string").write.parquet(f"{path}/airports.parquet")
    spark.createDataFrame([("z", None, 90.0, -180.0, -90.0, 180.0, 0)], "zone string, subzone string, tl_y double, tl_x double, br_y double, br_x double, zone_ord int"
                          ).write.parquet(f"{path}/zones.parquet")
    spark.read.parquet(f"{path}/all").write.parquet(f"{path}/flights.parquet")
    return path


@pytest.mark.parametrize("name", ["close_encounters", "resample_tracks", "flight_legs", "airport_hourly_movements", "aircraft_rotations"])
def test_equals_reference(spark, folder, name):
    result = getattr(movements, name)(spark, folder)
    con = duckdb_views(folder, "/*.parquet")
    assert result.count() > 3
    problems = compare(result, con, getattr(movements_sql, f"{name.upper()}_SQL"))
    assert not problems, "\n".join(problems)


def test_encounters_never_broadcast_reports(spark, folder):
    plan = movements.close_encounters(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
