"""skytrack: flight-tracking analytics on Spark.

The package turns a live aircraft-position feed (position reports plus airline,
airport and zone lookups) into partitioned Parquet tables and answers questions
about them with DataFrame and SQL plans:

* ``sources``   - table scans, feed payload and envelope decoding, message transports
* ``functions`` - column builders: sentinel cleaning, strict number parsing,
                  great-circle distance, zone boxes, time buckets
* ``operators`` - reusable DataFrame -> DataFrame steps (latest report per
                  flight, zone tagging, airport lookup, ranking, track pairs, graphs)
* ``plans``     - the analysis jobs, each a function of (spark, folder)
* ``streaming`` - Structured Streaming ingest and live tables
"""

__version__ = "0.1.0"
