"""Table access, session settings and scratch folders shared by the jobs."""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from logtide.operators.geo import GeoIndex, build_geo_index
from logtide.operators.landed import landed_records, landed_with_ids
from logtide.schemas import ENRICHED_COLUMNS


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Jobs write and group times in UTC whatever the caller's time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


_INDEXES: dict = {}


def geo_index(spark: SparkSession, tables_dir: str) -> GeoIndex:
    """The location database prepared for lookups, once per session and table version.

    The version is the table file's modification time when it is a local file;
    a replaced table is prepared again.
    """
    ensure_checkpoint_dir(spark)
    path = table_path(tables_dir, "geo_networks")
    local = path[len("file:"):] if path.startswith("file:") else path
    stamp = os.path.getmtime(local) if os.path.exists(local) else None
    key = (spark.sparkContext.applicationId, path, stamp)
    if stamp is None or key not in _INDEXES:
        spark.catalog.refreshByPath(path)
        _INDEXES[key] = build_geo_index(table(spark, tables_dir, "geo_networks"))
    return _INDEXES[key]


def landed(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Landed located records, byte-identical values once: the given columns, or all."""
    use_utc(spark)
    return landed_records(table(spark, tables_dir, "located_records"), columns or ENRICHED_COLUMNS)


def landed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed located record with its topic coordinates; repeats kept."""
    use_utc(spark)
    return landed_with_ids(table(spark, tables_dir, "located_records"))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets a temporary folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logtide-"))
        base = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. Only a local session without
    one gets a private temporary folder; a cluster must configure a shared one.
    """
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
