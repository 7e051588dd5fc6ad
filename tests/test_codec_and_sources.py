"""Round trips through the message codec, declared-schema scans and publishing."""
from tillroll.operators import invoices as inv
from tillroll.plans import lines as L
from tillroll.schema import RECORD, SALES_LINE
from tillroll.session import files_on_all_cores, run_dir
from tillroll.sources.records import HOURLY_ROW_GROUP, kafka_options, write_hourly_log, write_records
from tillroll.sources.tables import scan_sales_lines


def _as_records(records):
    from pyspark.sql import functions as F

    return records.select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def test_scan_csv_with_declared_schema(spark, scratch, data_dir):
    lines = scan_sales_lines(spark, f"{data_dir}/odd/invoice_lines.parquet")
    lines.write.option("header", "true").csv(f"{scratch}/csv")
    back = scan_sales_lines(spark, f"{scratch}/csv", fmt="csv", header="true")
    assert back.schema == SALES_LINE
    assert back.count() == lines.count()


def test_write_records_needs_a_target(spark, scratch):
    import pytest

    recs = spark.createDataFrame([], RECORD)
    with pytest.raises(ValueError):
        write_records(recs)
    write_records(recs, path=f"{scratch}/r")
    assert spark.read.parquet(f"{scratch}/r").columns == ["key", "value"]


def test_kafka_options():
    assert kafka_options("b:9092", "invoices") == {
        "kafka.bootstrap.servers": "b:9092", "subscribe": "invoices", "startingOffsets": "latest",
    }
    assert kafka_options("b:9092", "invoices", "earliest")["startingOffsets"] == "earliest"


def test_invoice_records_keyed_by_number(spark, data_dir):
    built = L.build_invoices(spark, f"{data_dir}/sf0.01")
    keys = inv.invoice_records(built).selectExpr("CAST(key AS STRING) AS k").distinct().count()
    assert keys == built.select("invoice_no").distinct().count()


def test_log_is_dealt_out_only_on_request(spark, data_dir):
    from tillroll.sources.tables import read_message_log

    path = f"{data_dir}/sf0.01/invoice_messages.parquet"
    assert read_message_log(spark, path, 8).rdd.getNumPartitions() == 8
    assert "Exchange" not in read_message_log(spark, path)._jdf.queryExecution().toString()


def test_a_busy_hour_is_decoded_by_several_tasks(spark):
    from pyspark.sql import functions as F

    # Made-up records that all arrive in the same second.
    values = spark.range(20_000).select(F.lit(None).cast("binary").alias("key"), F.sha2(F.col("id").cast("string"), 512).cast("binary").alias("value"))
    records = _as_records(values).withColumn("timestamp", F.lit("2024-01-01 10:00:00").cast("timestamp"))
    log = write_hourly_log(records.select(*RECORD.fieldNames()), f"{run_dir(spark, 'busy-hour')}/log")
    with files_on_all_cores(spark):
        path = spark.read.schema(RECORD).parquet(log).inputFiles()[0]
        shares = [r["count"] for r in spark.read.schema(RECORD).parquet(path).groupBy(F.spark_partition_id()).count().collect()]
    assert max(shares) <= HOURLY_ROW_GROUP < sum(shares)
