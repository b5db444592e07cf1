"""Wire and table schemas of the flight feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 fields of one flight position report, in feed order.
FLIGHT_FIELDS = [
    "id", "icao_24bit", "latitude", "longitude", "heading", "altitude",
    "ground_speed", "aircraft_code", "registration", "time",
    "origin_airport_iata", "destination_airport_iata", "number",
    "airline_iata", "on_ground", "vertical_speed", "callsign", "airline_icao",
]
# Hourly partition columns of the landed flight table.
PARTITION_COLUMNS = ["year", "month", "day", "hour"]
# Flight fields carried as text on the wire and in the landed table.
FLIGHT_TEXT_FIELDS = [f for f in FLIGHT_FIELDS if f != "time"]
# Measures that the cleaned table types as int.
FLIGHT_INT_MEASURES = ["heading", "altitude", "ground_speed", "on_ground",
                       "vertical_speed"]
# Measures that the cleaned table types as double.
FLIGHT_DOUBLE_MEASURES = ["latitude", "longitude"]

AIRLINE_FIELDS = ["name", "code", "icao"]
AIRPORT_FIELDS = ["name", "iata", "icao", "altitude", "latitude", "longitude"]
ZONE_FIELDS = ["zone", "subzone", "tl_y", "tl_x", "br_y", "br_x"]
ZONE_CORNERS = ["tl_y", "tl_x", "br_y", "br_x"]

FLIGHT_DATA = T.StructType(
    [T.StructField(f, T.IntegerType() if f == "time" else T.StringType())
     for f in FLIGHT_FIELDS])

# Landed flight table: the 18 wire fields plus the hourly partition columns.
FLIGHTS_TABLE = T.StructType(
    list(FLIGHT_DATA.fields)
    + [T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS])
