"""Silver, replay, backfill, upsert and maintenance jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from marketlake.plans import maintenance, recovery
from marketlake.schemas import  TICK_SCHEMA
from marketlake.sources.fs import replace_table
from marketlake.sources.tables import read_table


def test_failed_rewrite_leaves_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(5).write.parquet(path)
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark, spark.read.parquet(path).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 5
    assert [p.name for p in tmp_path.iterdir()] == ["table"]


def _tick(eid, price):
    # Made-up ticks for the upsert case.
    return ("v1", eid, "price_tick", "2024-03-11T15:00:00Z", "AAPL", price, 10, price - 0.01, price + 0.01,
            0.02, "NYSE", "QUOTE_UPDATE", "OPEN", dt.date(2024, 3, 11))


def test_upsert_replaces_and_inserts(spark, tmp_path):
    path = str(tmp_path / "target")
    spark.createDataFrame([_tick("a", 1.0), _tick("b", 2.0)], TICK_SCHEMA).write.parquet(path)
    updates = spark.createDataFrame([_tick("b", 3.0), _tick("c", 4.0)], TICK_SCHEMA)
    merged = {r.event_id: r.price for r in recovery.upsert_table(spark, path, updates).collect()}
    assert merged == {"a": 1.0, "b": 3.0, "c": 4.0}
    with pytest.raises(ValueError):
        recovery.upsert_table(spark, path, spark.createDataFrame([_tick("d", 1.0), _tick("d", 2.0)], TICK_SCHEMA))
    assert spark.read.parquet(path).count() == 3


def test_compaction_keeps_rows_and_partitioning(spark, sf_small, tmp_path):
    path = str(tmp_path / "ticks")
    bronze = read_table(spark, sf_small, "tick_bronze")
    bronze.repartition(12).write.partitionBy("event_date").parquet(path)
    status = maintenance.compact(spark, path, ["event_date"], target_files=1)
    assert status["files_after"] < status["files_before"]
    after = spark.read.schema(bronze.schema).parquet(path).select(*bronze.columns)
    assert after.exceptAll(bronze).isEmpty() and bronze.exceptAll(after).isEmpty()
    dates = bronze.select("event_date").distinct().count()
    assert status["files_after"] <= dates


def test_cluster_orders_files_by_symbol(spark, sf_small, tmp_path):
    path = str(tmp_path / "ticks")
    bronze = read_table(spark, sf_small, "tick_bronze")
    bronze.repartition(8).write.parquet(path)
    maintenance.cluster(spark, path, "stock_symbol", files=4)
    after = spark.read.parquet(path)
    assert after.exceptAll(bronze).isEmpty() and bronze.exceptAll(after).isEmpty()
    spans = (after.withColumn("f", F.input_file_name()).groupBy("stock_symbol")
             .agg(F.countDistinct("f").alias("files")).agg(F.max("files")).first()[0])
    assert spans <= 2


def test_maintenance_continues_after_a_failure(spark, sf_small, tmp_path):
    small, big = str(tmp_path / "small"), str(tmp_path / "big")
    bronze = read_table(spark, sf_small, "tick_bronze")
    bronze.repartition(4).write.parquet(small)
    bronze.repartition(6).write.parquet(big)
    specs = [maintenance.TableSpec(small), maintenance.TableSpec(str(tmp_path / "missing")),
             maintenance.TableSpec(big)]
    status = {r.table.rsplit("/", 1)[-1]: r for r in maintenance.maintain_tables(spark, specs).collect()}
    assert status["small"].status == "skipped"
    assert status["missing"].status == "failed"
    assert status["big"].status == "rewritten" and status["big"].rows == bronze.count()


def test_cli_rejects_malformed_date(capsys):
    from marketlake import cli
    assert cli.main(["replay", "--bronze", "x", "--out", "y", "--date", "2024-3-13"]) == 2
    assert "yyyy-mm-dd" in capsys.readouterr().err


def test_cli_replay(spark, sf_small, tmp_path, capsys):
    from marketlake import cli
    assert cli.main(["replay", "--bronze", sf_small, "--out", str(tmp_path), "--date", "2024-03-13",
                     "--symbol", "AAPL"], spark=spark) == 0
    out = capsys.readouterr().out
    assert "price_ticks" in out and "trade_events" in out
