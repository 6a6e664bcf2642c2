"""Single-topic ingestion: rate limits on files, restarts and the commands."""

from pyspark.sql import functions as F

from marketlake import cli


def _part(spark, root, table, folder, odd):
    messages = spark.read.parquet(f"{root}/{table}.parquet").filter(F.col("offset") % 2 == odd)
    messages.write.mode("append").parquet(folder)


def test_commands_start_each_job(spark, sf_small, tmp_path, capsys):
    for job, table, topic, more in (
            ("ingest-json", "json_messages", "price_ticks", []),
            ("ingest-trades", "avro_messages", "trade_events", ["--registry", f"{sf_small}/schema_registry.parquet"])):
        out = f"{tmp_path}/{job}"
        assert cli.main([job, "--source", f"{sf_small}/{table}.parquet", "--out", f"{out}/bronze", "--checkpoint",
                         f"{out}/checkpoint", "--max-messages", "60", "--once", *more], spark) == 0
        messages = spark.read.parquet(f"{sf_small}/{table}.parquet").filter(F.col("topic") == topic).count()
        assert spark.read.schema("event_id string").parquet(f"{out}/bronze").count() == messages
        assert f"{messages} messages in" in capsys.readouterr().out
