"""Continuous enrichment: topic records or log-file lines to located records.

Each micro-batch is checked, split into quarantine and accepted lines, located
and written. Both outputs come from one ``foreachBatch`` so the input is read
once; the batch is persisted while both writes run. Table outputs are written
idempotently per batch id, so a restart never duplicates or loses rows. The
Kafka output is at-least-once, as Kafka's sink is.
"""

from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logtide.operators import enrich, geo, parse
from logtide.operators.landed import parse_enriched_json
from logtide.schemas import ENRICHED_COLUMNS, TOPIC_ID_COLUMNS
from logtide.sources.topics import read_topic
from logtide.streaming.sinks import write_idempotent

IndexSource = Callable[[], geo.GeoIndex]


def static_index(networks: DataFrame) -> IndexSource:
    """The location database prepared once, for every batch."""
    index = geo.build_geo_index(networks)
    return lambda: index


class RefreshingIndex:
    """The location database, prepared anew when the table at ``path`` was replaced.

    Every batch asks for the names, sizes and times of the table's files. While they stay as they are,
    the index stays too. After a change, the address ranges are computed again only if networks came
    or went; new locations of the same networks take effect without that.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.version = self.index = None

    def __call__(self) -> geo.GeoIndex:
        version = files_version(self.spark, self.path)
        if version != self.version:
            self.spark.catalog.refreshByPath(self.path)
            self.index = geo.build_geo_index(self.spark.read.parquet(self.path), previous=self.index)
            self.version = version
        return self.index


def files_version(spark: SparkSession, path: str) -> tuple:
    """A value that changes with the files at ``path``; their contents are not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select(F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)").alias("file")))
    return tuple(files.agg(F.count("*"), F.sum("file")).first())


class TooManyRejected(RuntimeError):
    """A batch has so many malformed records that its feed must be broken."""


class TopicEnrichment:
    """``foreachBatch`` handler for topic records.

    Writes quarantined records (topic, partition, offset, line as ``value``,
    ``error``) to ``quarantine_path`` and located records either as JSON values
    to a Kafka topic, as JSON values to ``values_path``, or as typed rows
    partitioned by event date to ``table_path``. With ``strict`` a missing or
    oversized status or size is an error too.

    ``report`` is called with the batch id, its records and how many of them were rejected; both are
    counted while the quarantine is written. If more than ``max_rejected`` of a batch of at least
    ``min_records`` are rejected, the stream stops with ``TooManyRejected`` before any of that batch is
    published. A restart takes the batch up again.
    """

    def __init__(self, index: IndexSource, quarantine_path: str, values_path: str | None = None,
                 table_path: str | None = None, brokers: str | None = None,
                 output_topic: str | None = None, strict: bool = False, max_rejected: float | None = None,
                 min_records: int = 100, report: Callable[[int, int, int], None] | None = None):
        self.strict = strict
        self.max_rejected, self.min_records, self.report = max_rejected, min_records, report
        self.index, self.quarantine_path = index, quarantine_path
        self.values_path, self.table_path = values_path, table_path
        self.brokers, self.output_topic = brokers, output_topic

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        checked = parse.validate_records(batch, strict=self.strict)
        # Only the quarantine needs the text of a line; for accepted ones it would take most of the kept batch.
        checked = checked.withColumn("line", F.when(F.col("error").isNotNull(), F.col("line"))).persist()
        try:
            self._quarantine(checked, batch_id)
            located = geo.keep_located(enrich.enrich_parsed(
                parse.accepted(checked), self.index(), extra=TOPIC_ID_COLUMNS))
            if self.table_path:
                write_idempotent(enrich.with_event_date(located).select(*ENRICHED_COLUMNS, "event_date"),
                                 self.table_path, batch_id, ["event_date"])
            values = enrich.to_json_records(located, extra=TOPIC_ID_COLUMNS)
            if self.values_path:
                write_idempotent(values, self.values_path, batch_id)
            if self.brokers and self.output_topic:
                (values.select(F.lit(None).cast("binary").alias("key"), "value")
                 .write.format("kafka").option("kafka.bootstrap.servers", self.brokers)
                 .option("topic", self.output_topic).save())
        finally:
            checked.unpersist()


    def _quarantine(self, checked: DataFrame, batch_id: int) -> None:
        counted = Observation()
        rows = checked.observe(counted, F.count(F.lit(1)).alias("records"), F.count("error").alias("rejected"))
        write_idempotent(parse.quarantine_rows(rows), self.quarantine_path, batch_id)
        if self.report is None and self.max_rejected is None:
            return
        records, rejected = (counted.get.get(name) or 0 for name in ("records", "rejected"))
        if self.report:
            self.report(batch_id, records, rejected)
        if self.max_rejected is not None and records >= self.min_records and rejected > self.max_rejected * records:
            raise TooManyRejected(f"{rejected} of {records} records of batch {batch_id} are malformed; see {self.quarantine_path}")


class FileEnrichment:
    """``foreachBatch`` handler for log-file lines (``file_path``, ``value``).

    Located rows go to ``table_path`` partitioned by event date; bad lines go to
    ``quarantine_path`` with file_path, line and reason.
    """

    def __init__(self, index: IndexSource, table_path: str, quarantine_path: str):
        self.index, self.table_path, self.quarantine_path = index, table_path, quarantine_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        checked = parse.check_lines(batch.select("file_path", "value"), "value").persist()
        try:
            bad = parse.quarantined(checked).select(
                "file_path", F.col("value").alias("line"), F.col("error").alias("reason"))
            write_idempotent(bad, self.quarantine_path, batch_id)
            located = geo.keep_located(enrich.enrich_parsed(parse.accepted(checked), self.index()))
            write_idempotent(enrich.with_event_date(located).select(*ENRICHED_COLUMNS, "event_date"),
                             self.table_path, batch_id, ["event_date"])
        finally:
            checked.unpersist()


class Landing:
    """``foreachBatch`` handler landing output-topic JSON into a date-partitioned table.

    Records that do not decode go to the quarantine with their coordinates and
    the value as text. Landing keeps repeats.
    """

    def __init__(self, table_path: str, quarantine_path: str):
        self.table_path, self.quarantine_path = table_path, quarantine_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_enriched_json(batch.select(*TOPIC_ID_COLUMNS, "value")).persist()
        try:
            good = enrich.with_event_date(parsed.where("landed")).select(*ENRICHED_COLUMNS, "event_date")
            write_idempotent(good, self.table_path, batch_id, ["event_date"])
            bad = parsed.where(~F.col("landed")).select(
                *TOPIC_ID_COLUMNS, F.make_valid_utf8(F.col("value").cast("string")).alias("value"))
            write_idempotent(bad, self.quarantine_path, batch_id)
        finally:
            parsed.unpersist()


def enrich_stream(records: DataFrame, networks: DataFrame, checkpoint: str, quarantine_path: str,
                  brokers: str | None = None, output_topic: str | None = None,
                  values_path: str | None = None, table_path: str | None = None,
                  trigger: dict | None = None, strict: bool = False, **gate):
    """Starts the continuous enrichment of topic records; returns the running query.

    Located records go to a Kafka topic, a table of JSON values and/or a table of
    typed rows; malformed lines go to the quarantine. The query resumes from
    ``checkpoint`` after a restart. ``gate`` takes ``max_rejected``, ``min_records`` and ``report`` of
    ``TopicEnrichment``.
    """
    handler = TopicEnrichment(static_index(networks), quarantine_path, values_path, table_path,
                              brokers, output_topic, strict, **gate)
    writer = records.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def enrich_topics(spark: SparkSession, brokers: str, topics: str | list, output_topic: str | None, networks_path: str,
                  checkpoint: str, quarantine_path: str, **outputs):
    """Starts the whole job from names: input topics, output topic, location table and folders.

    ``outputs`` are further arguments of ``enrich_stream``. Returns the running query.
    """
    return enrich_stream(read_topic(spark, brokers, topics), spark.read.parquet(networks_path), checkpoint,
                         quarantine_path, brokers=brokers, output_topic=output_topic, **outputs)


def land_enriched(records: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                  trigger: dict | None = None):
    """Starts landing output-topic JSON into a date-partitioned table; returns the query."""
    writer = (records.writeStream.foreachBatch(Landing(table_path, quarantine_path))
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
