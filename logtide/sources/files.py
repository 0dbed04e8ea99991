"""Log folders: which files are access logs, reading them and appending to them.

Each server writes into its own folder under a log root. Lines are split on LF
only, so a CR written by a Windows server stays at the end of its line.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Access logs taken by the archive backfill: the live file, rotated copies and
# compressed daily files.
ARCHIVE_NAME = r"^(access\.log|access\.log\.\d+|access-\d{8}\.log\.gz)$"


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def directly_under(path: Column, root: str) -> Column:
    """True when the file lies directly in a folder directly under ``root``."""
    prefix = root.rstrip("/") + "/"
    rest = F.substring(path, len(prefix) + 1, 1 << 30)
    return path.startswith(prefix) & (F.size(F.split(rest, "/")) == 2)


def select_log_files(lines: DataFrame, root: str, suffix: str = ".log",
                     path: str = "file_path") -> DataFrame:
    """Lines of files directly in a server folder whose names end in ``suffix`` (case-sensitive)."""
    p = F.col(path)
    return lines.where(directly_under(p, root) & file_name(p).endswith(suffix))


def select_archive_files(lines: DataFrame, root: str, path: str = "file_path") -> DataFrame:
    """Lines of access.log, access.log.N and access-YYYYMMDD.log.gz in each server folder."""
    p = F.col(path)
    return lines.where(directly_under(p, root) & file_name(p).rlike(ARCHIVE_NAME))


def read_log_files(spark: SparkSession, folder: str, glob: str = "*.log",
                   stream: bool = False, max_files_per_trigger: int | None = None,
                   options: dict | None = None) -> DataFrame:
    """Every line of the files matching ``glob`` directly in ``folder``: file_path, file_modified, value.

    ``folder`` may itself be a glob such as ``/srv/weblogs/*`` to read every
    server folder. Files ending in ``.gz`` are decompressed. As a stream, new
    files are picked up on each trigger and each file is read once.
    """
    path = f"{folder.rstrip('/')}/{glob}"
    if stream:
        reader = spark.readStream.format("text").option("lineSep", "\n")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        df = reader.load(path)
    else:
        df = spark.read.format("text").option("lineSep", "\n").load(path)
    return df.select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("file_modified"), "value")


def write_log_files(lines: DataFrame, path: str, value: str = "value") -> None:
    """Appends lines as text under ``path``; gzip when it ends in ``.gz`` in any case.

    Spark writes a folder of part files and creates missing parent folders;
    append mode never replaces earlier output.
    """
    writer = lines.select(value).write.mode("append").option("lineSep", "\n")
    if path.lower().endswith(".gz"):
        writer = writer.option("compression", "gzip")
    writer.text(path)
