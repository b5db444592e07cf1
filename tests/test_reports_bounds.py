"""Approximate reports stay within their stated error bounds on the real tables."""

import math

import duckdb

from skytrack.plans import quality
from support import data_folder


def test_approx_distinct_aircraft_within_bound(spark):
    folder = data_folder("sf0.01")
    got = {r["airline_icao"]: (r["reports"], r["approx_aircraft"])
           for r in quality.approx_distinct_aircraft(spark, folder).collect()}
    con = duckdb.connect()
    exact = con.execute(f"""
        WITH n AS (SELECT CASE WHEN airline_icao IN ('N/A','NaN','') THEN NULL ELSE airline_icao END a,
                          CASE WHEN icao_24bit IN ('N/A','NaN','') THEN NULL ELSE icao_24bit END x
                   FROM read_parquet('{folder}/flights.parquet'))
        SELECT a, count(*), count(DISTINCT x) FROM n WHERE a IS NOT NULL GROUP BY a""").fetchall()
    assert len(exact) == len(got)
    for a, reports, distinct in exact:
        assert got[a][0] == reports
        assert abs(got[a][1] - distinct) <= 0.1 * distinct + 2


def test_altitude_quantiles_within_rank_tolerance(spark):
    folder = data_folder("odd")
    got = {r["aircraft_code"]: r for r in quality.approx_altitude_quantiles(spark, folder).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""
        WITH n AS (SELECT CASE WHEN aircraft_code IN ('N/A','NaN','') THEN NULL ELSE aircraft_code END m,
                          on_ground g, altitude a FROM read_parquet('{folder}/flights.parquet'))
        SELECT m, list(CAST(trunc(CAST(a AS DOUBLE)) AS INTEGER) ORDER BY CAST(a AS DOUBLE))
        FROM n WHERE m IS NOT NULL AND regexp_full_match(g, '[+-]?[0-9]+(\\.[0-9]+)?')
          AND CAST(g AS DOUBLE) = 0 AND regexp_full_match(a, '[+-]?[0-9]+(\\.[0-9]+)?')
        GROUP BY m""").fetchall()
    assert len(rows) == len(got)
    for model, values in rows:
        n = len(values)
        assert got[model]["reports"] == n
        for q, col in ((0.5, "p50_altitude"), (0.95, "p95_altitude")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[model][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
