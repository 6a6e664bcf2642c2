"""Compaction by partition: only what has gathered small files is rewritten, and only once."""

from marketlake.plans import maintenance


def _table(spark, path):
    rows = spark.range(300).selectExpr("id", "concat('s', id % 7) stock_symbol", "if(id % 3 = 0, null, id % 3) day")
    rows.filter("day = 1 or day is null").repartition(6).write.partitionBy("day").parquet(path)
    rows.filter("day = 2").coalesce(1).write.mode("append").partitionBy("day").parquet(path)
    return rows


def test_second_maintenance_run_skips_every_table(spark, tmp_path):
    _table(spark, f"{tmp_path}/table")
    spec = maintenance.TableSpec(f"{tmp_path}/table", ("day",))
    statuses = [maintenance.maintain_tables(spark, [spec]).first()["status"] for _ in range(2)]
    assert statuses == ["rewritten", "skipped"]
