"""Streaming sources: channel messages and event files landing in a folder.

Both are file sources with a declared schema (never inferred).  A landing
folder is read as files arrive; a micro-batch takes about ``MICRO_BATCH_BYTES``,
or ``max_files_per_trigger`` files where that is given.  The source's offsets live in the query checkpoint, so a
restarted query resumes after the last committed file.  On a cluster with the
Kafka connector installed, the channel could instead be read with
``format("kafka")`` and its ``value`` column decoded the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.schema import MESSAGE_SCHEMA, VIEW_EVENT_SCHEMA

#: Many small files make one micro-batch, and a long backlog makes several.
MICRO_BATCH_BYTES = 4 << 30


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file source reads folders: a single-file table is read as its parent
    folder filtered to that file name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def _file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None, glob: str | None) -> DataFrame:
    if glob is None:
        path, glob = stream_location(spark, path)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def message_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """Channel messages (``offset, type, channel, data, received_at``) as they land."""
    return _file_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger, glob)


def event_file_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """View-event files (the six event fields and ``batch_id``) as they land."""
    return _file_stream(spark, path, VIEW_EVENT_SCHEMA, max_files_per_trigger, glob)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """Channel messages read from a Kafka topic, shaped like the message table.

    Needs the Spark Kafka connector on the classpath.  Each record becomes a
    ``message`` row: its value is the payload, its Kafka offset the message
    offset (unique within a single-partition topic; with several partitions,
    offsets are unique per partition only) and its timestamp the arrival time.
    """
    from pyspark.sql import functions as F

    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("offset").cast("bigint").alias("offset"),
        F.lit("message").alias("type"),
        F.col("topic").alias("channel"),
        F.col("value").cast("string").alias("data"),
        F.col("timestamp").alias("received_at"),
    )
