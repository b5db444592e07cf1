"""Jobs that write tables: typed copy, message routing, re-partitioning, compaction, replay."""

import os

import pytest
from pyspark.sql import functions as F

from skytrack.plans import feed_jobs, landed, maintenance
from skytrack.schemas import FLIGHT_FIELDS, PARTITION_COLUMNS
from skytrack.sources.tables import read_flights, replace_table
from support import data_folder


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_typed_table_is_partitioned_like_its_input(spark, scratch):
    folder = data_folder("sf0.001")
    out = landed.write_clean_flights(spark, folder, f"{scratch}/clean")
    assert _same_rows(out.select(*landed.clean_flights(spark, folder).columns),
                      landed.clean_flights(spark, folder))
    assert any(name.startswith("year=") for name in os.listdir(f"{scratch}/clean"))


def test_messages_are_routed_to_table_or_quarantine(spark, scratch):
    folder = data_folder("sf0.001")
    msgs = spark.read.parquet(f"{folder}/feed_msgs.parquet").where(F.col("topic") == "flights")
    feed_jobs.route_flight_messages(spark, msgs, f"{scratch}/flights", f"{scratch}/quarantine")
    status = feed_jobs.quarantine_flight_msgs(spark, folder)
    ok = status.where(F.col("status") == "ok").count()
    assert spark.read.parquet(f"{scratch}/flights").count() == ok
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert bad.count() == msgs.count() - ok
    assert set(bad.columns) >= {"value", "reason"} and bad.where(F.col("reason") == "ok").count() == 0


def test_rewrite_by_report_time(spark, scratch):
    folder = data_folder("odd")
    out = maintenance.write_by_report_time(spark, folder, f"{scratch}/by_time")
    flights = read_flights(spark, folder)
    assert _same_rows(out.select(*FLIGHT_FIELDS), flights.select(*FLIGHT_FIELDS))
    hours = out.where(F.col("time").isNotNull()).select(
        "time", F.make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0)).alias("h"))
    assert hours.where((F.unix_seconds("h") > F.col("time"))
                       | (F.unix_seconds("h") + 3600 <= F.col("time"))).count() == 0


def test_compaction_swaps_a_catalog_table(spark, scratch):
    folder = data_folder("sf0.001")
    src = f"{scratch}/landed"
    read_flights(spark, folder).repartition(12).write.partitionBy(*PARTITION_COLUMNS).parquet(src)
    spark.sql(f"CREATE TABLE landed_flights USING parquet LOCATION '{src}'")
    spark.sql("ALTER TABLE landed_flights RECOVER PARTITIONS")
    before = spark.table("landed_flights")
    files_before = len(before.inputFiles())
    new = maintenance.compact_table(spark, src, f"{scratch}/compacted", table_name="landed_flights")
    after = spark.table("landed_flights")
    assert _same_rows(after.select(*before.columns), spark.read.parquet(src).select(*before.columns))
    assert len(after.inputFiles()) < files_before
    assert new.count() == after.count()
    spark.sql("DROP TABLE landed_flights")


def test_compaction_beside_an_ingest_keeps_every_row(spark, scratch, monkeypatch):
    # Made-up landed rows in three partitions, one of them without an hour.
    rows = [("a", 2026, 3, 2, 1), ("b", 2026, 3, 2, 1), ("c", 2026, 3, 2, 2), ("d", 2026, 3, 2, None)]
    schema = "id string, year int, month int, day int, hour int"
    src = f"{scratch}/landed"

    def land(values):
        (spark.createDataFrame(values, schema).repartition(len(values)).write.mode("append")
         .partitionBy(*PARTITION_COLUMNS).parquet(src))

    land(rows)
    spark.sql(f"CREATE TABLE busy_flights ({schema}) USING parquet "
              f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{src}'")
    spark.sql("ALTER TABLE busy_flights RECOVER PARTITIONS")
    switch = maintenance.switch_partitions
    switched = []

    def switch_after_a_landing(*args):
        land([("late", 2026, 3, 2, 2)])
        switched.extend(switch(*args))

    monkeypatch.setattr(maintenance, "switch_partitions", switch_after_a_landing)
    maintenance.compact_table(spark, src, f"{scratch}/compacted", table_name="busy_flights")
    assert sorted(r["id"] for r in spark.table("busy_flights").collect()) == ["a", "b", "c", "d", "late"]
    assert switched == ["year=2026/month=3/day=2/hour=1", "year=2026/month=3/day=2/hour=__HIVE_DEFAULT_PARTITION__"]
    spark.sql("DROP TABLE busy_flights")


def test_failed_replacement_leaves_the_old_table(spark, scratch):
    table = f"{scratch}/lookup.parquet"
    replace_table(spark.range(3), table)
    broken = spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        replace_table(broken, table)
    assert spark.read.parquet(table).count() == 3
    # A table may be replaced by rows read from itself.
    replace_table(spark.read.parquet(table).where("id > 0"), table)
    assert spark.read.parquet(table).count() == 2
