"""The message log as a stream, and keyed records as output.

Live deployments read and write Kafka (``spark-sql-kafka-0-10`` on the
classpath); landed copies of the log are read as a file stream with the same
seven record columns, so every downstream operator is source-agnostic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import RECORD
from tillroll.session import date_in_name_order

BYTES_PER_TRIGGER = 64 << 30
"""Bytes of landed files that a micro-batch takes by default; size it to the cluster."""

HOURLY_ROW_GROUP = 2_000
"""Records in a row group of an hourly log, the least that a task decodes."""


def kafka_options(
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of a Kafka source subscribed to one topic.

    A fresh live run starts at the latest offset; a backfill passes
    ``"earliest"``.  A restarted query ignores this and resumes from its
    checkpoint.  ``min_partitions`` lets Spark split a heavy topic partition
    (such as one that receives every record sent under a constant key)
    over several tasks; ``max_offsets_per_trigger`` bounds each micro-batch,
    so a backfill from ``"earliest"`` proceeds in steps of known size.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Raw records of a Kafka topic: key, value, topic, partition, offset, timestamp, timestampType."""
    opts = kafka_options(servers, topic, starting_offsets, min_partitions, max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**opts).load()


def stream_log_files(
    spark: SparkSession,
    folder: str,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
    glob: str | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
    schema: T.StructType = RECORD,
) -> DataFrame:
    """Raw records landed as files in ``folder``, read as a stream.

    The record schema is declared, never inferred.  Files are taken oldest
    first.  A micro-batch ends with the file that reaches ``bytes_per_trigger``,
    or after ``files_per_trigger`` files if that is given, so that a backlog
    is worked off in steps whose closed windows leave the state.  ``glob``
    selects file names within the folder, and ``schema`` is that of files
    with other columns, such as decoded records.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(bytes_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def write_arrival_log(records: DataFrame, folder: str, segments: int | None = None) -> int:
    """Land raw records as files that a file stream takes in order of arrival; returns their number at most.

    ``segments`` is the number of files, each written by its own task; by
    default the session's number of shuffle partitions.
    """
    spark = records.sparkSession
    segments = segments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ("timestamp", "partition", "offset")
    records.repartitionByRange(segments, *order).sortWithinPartitions(*order).write.parquet(folder)
    date_in_name_order(spark, folder)
    return segments


def write_hourly_log(records: DataFrame, folder: str, arrival: str = "timestamp") -> str:
    """Land records in order of ``arrival``, an hour or less in each file; returns the path to stream them from.

    Tasks take equal shares of the log and begin a new file with each hour, so
    the number of files grows with the time that the log covers.  Small row
    groups let several tasks decode a busy hour's file.
    """
    spark = records.sparkSession
    order = (arrival, "partition", "offset")
    hour = F.date_format(F.col(arrival), "yyyyMMddHH").alias("hour")
    segments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = records.repartitionByRange(segments, *order).select("*", hour)
    written = dealt.sortWithinPartitions("hour", *order).write.partitionBy("hour")
    written.option("parquet.block.row.count.limit", str(HOURLY_ROW_GROUP)).parquet(folder)
    date_in_name_order(spark, f"{folder}/hour=*")
    return f"{folder}/hour=*"


def write_records(records: DataFrame, path: str | None = None, servers: str | None = None, topic: str | None = None) -> None:
    """Publish keyed records (``key``, ``value`` binary) to a Kafka topic or a folder.

    With ``servers`` and ``topic`` the records go to Kafka, partitioned by
    their key; with ``path`` they are written as Parquet files.
    """
    if servers and topic:
        records.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).option(
            "topic", topic
        ).save()
    elif path:
        records.select("key", "value").write.mode("errorifexists").parquet(path)
    else:
        raise ValueError("give a folder path, or Kafka servers and a topic")
