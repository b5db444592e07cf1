"""The analysis notebook as one job: every question, fixed and as written, in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.operators.airports import airport_lookup
from skytrack.operators.observations import latest_observation
from skytrack.plans import questions
from skytrack.session import checkpoint_root
from skytrack.sources.tables import read_airports, read_flights, read_zones

QUESTIONS = [
    ("q1", "top_airline"), ("q2", "regional_leader"), ("q3", "longest_route"),
    ("q4", "latest_report"), ("q5", "mean_distance"), ("q6", "mean_time"),
    ("q7", "top_aircraft"), ("q8", "top_models"),
]


def analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per answer row: question, variant (fixed / as_written) and the row as JSON.

    The latest report per flight and the airport lookup feed most fixed
    answers; each is computed once and checkpointed to the shared checkpoint
    folder, so the report reads them instead of recomputing them per question.
    """
    checkpoint_root(spark)
    flights, airports, zones = (read_flights(spark, folder), read_airports(spark, folder),
                                read_zones(spark, folder))
    latest = latest_observation(flights).checkpoint(eager=True)
    lookup = airport_lookup(airports, zones).checkpoint(eager=True)
    answers = {
        "q1_top_airline": (questions.top_airline(flights, latest),
                           questions.top_airline_as_written(flights)),
        "q2_regional_leader": (questions.regional_leader(flights, airports, zones, latest, lookup),
                               questions.regional_leader_as_written(flights, airports, zones)),
        "q3_longest_route": (questions.longest_route(flights, airports, zones, latest, lookup),
                             questions.longest_route_as_written(flights, airports)),
        "q4_latest_report": (questions.latest_report(flights, airports, zones, latest, lookup),
                             questions.latest_report_as_written(flights, airports)),
        "q5_mean_distance": (questions.mean_distance(flights, airports, zones, latest, lookup),
                             questions.mean_distance_as_written(flights, airports, zones)),
        "q6_mean_time": (questions.mean_time(flights, zones, latest),
                         questions.mean_time_as_written(flights, zones)),
        "q7_top_aircraft": (questions.top_aircraft(flights, latest),
                            questions.top_aircraft_as_written(flights)),
        "q8_top_models": (questions.top_models(flights, latest),
                          questions.top_models_as_written(flights)),
    }
    parts = []
    for name, (fixed, written) in answers.items():
        for variant, df in (("fixed", fixed), ("as_written", written)):
            parts.append(df.select(F.lit(name).alias("question"), F.lit(variant).alias("variant"),
                                   F.to_json(F.struct(*df.columns),
                                             {"ignoreNullFields": "false"}).alias("answer")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
