"""Streaming jobs over log folders: ingest finished files once, ship them, enrich them."""

from pyspark.sql import DataFrame, SparkSession

from logtide.sources.files import read_log_files
from logtide.sources.topics import publish_records
from logtide.streaming.enrich import FileEnrichment, static_index

POLL = "5 seconds"


def ingest_log_files(spark: SparkSession, folders: str, glob: str = "*.log",
                     archive_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Finished log files as a stream of lines; the checkpoint remembers taken files.

    ``folders`` may be a glob over server folders (``/srv/weblogs/*``); only files
    directly inside them match. With ``archive_dir`` a processed file is moved
    there after its batch commits; source files are never truncated or rewritten.
    """
    options = {"cleanSource": "archive", "sourceArchiveDir": archive_dir} if archive_dir else None
    return read_log_files(spark, folders, glob, stream=True,
                          max_files_per_trigger=max_files_per_trigger, options=options)


def start_ingest(spark: SparkSession, folders: str, table_path: str, checkpoint: str, glob: str = "*.log",
                 archive_dir: str | None = None):
    """Starts copying the lines of new log files into a table, polling every 5 seconds; returns the query."""
    lines = ingest_log_files(spark, folders, glob, archive_dir).select("file_path", "value")
    return (lines.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint)
            .trigger(processingTime=POLL).start())


def start_enrichment(spark: SparkSession, folders: str, networks: DataFrame, table_path: str, quarantine_path: str,
                     checkpoint: str, glob: str = "*.log", archive_dir: str | None = None):
    """Starts enriching new log files into the located table, polling every 5 seconds; returns the query."""
    handler = FileEnrichment(static_index(networks), table_path, quarantine_path)
    lines = ingest_log_files(spark, folders, glob, archive_dir)
    return (lines.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .trigger(processingTime=POLL).start())


def ship_log_files(spark: SparkSession, folders: str, brokers: str, topic: str, checkpoint: str,
                   key: str | None = None, glob: str = "*.log"):
    """Ships new log files' lines to a topic, polling every 5 seconds; send errors stop the query."""
    lines = ingest_log_files(spark, folders, glob)
    records = publish_records(lines, "value", key)
    return (records.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers)
            .option("topic", topic).option("checkpointLocation", checkpoint)
            .trigger(processingTime=POLL).start())
