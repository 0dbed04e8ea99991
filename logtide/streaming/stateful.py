"""Stream operators with state of their own, on ``transformWithState``.

Both keep their entries in Spark's state store and set timers on the stream's own clock, the watermark,
so an entry goes when its time is over whether or not more rows of its key come. Such state needs the
RocksDB store, which both choose for the session.
"""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

KEPT = "topic string, partition int, offset bigint, value string"
SESSION_CHANGES = ("host string, session_start timestamp, session_end timestamp, requests bigint, "
                   "closed boolean, merged boolean")
BUCKETS = 256
PARTS = 8  # state entries of a bucket of clients
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_MINUTE = 60_000
_SPAN = {"host": "object", "first": "int64", "last": "int64", "requests": "int64"}


def _use_keyed_state(spark: SparkSession) -> None:
    """New queries of the session keep their state in RocksDB; restarted ones stay with what they had."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)


def _next_minute(ms: int) -> int:
    """The full minute at or after a time, so that entries of a bucket go together."""
    return -(-ms // _MINUTE) * _MINUTE


class _FirstCopies(StatefulProcessor):
    """Per hash bucket, the values seen within the horizon.

    A state entry holds all values whose digests start with the same five bits. A large batch so
    takes a call to the state store for each such group, not for each value; a small one still touches
    only the entries of its own values.
    """

    def __init__(self, horizon_ms: int):
        self.horizon_ms = horizon_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.seen = handle.getMapState("seen", "part int", "digests array<binary>, arrivals_ms array<bigint>")

    def _timer(self, arrival_ms):
        self.handle.registerTimer(_next_minute(int(arrival_ms) + self.horizon_ms + 1))

    def handleInputRows(self, key, rows, timerValues):
        batch = pd.concat(list(rows), ignore_index=True)
        batch["digest"] = batch["digest"].map(bytes)
        batch = batch.sort_values(["arrival_ms", "partition", "offset"]).drop_duplicates("digest")
        new = []
        for first, group in batch.groupby(batch["digest"].str[0] // 8):
            at = (int(first),)
            digests, arrivals = self.seen.getValue(at) if self.seen.containsKey(at) else ((), ())
            group = group[~group["digest"].isin({bytes(d) for d in digests})]
            if len(group):
                self.seen.updateValue(at, ([*digests, *group["digest"]], [*arrivals, *group["arrival_ms"].tolist()]))
                new.append(group)
        if new:
            new = pd.concat(new)
            self._timer(new["arrival_ms"].min())
            yield new[["topic", "partition", "offset", "value"]].astype({"partition": "int32"})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        now, oldest = timerValues.getCurrentWatermarkInMs(), None
        for at, (digests, arrivals) in list(self.seen.iterator()):
            left = [(d, a) for d, a in zip(digests, arrivals) if _next_minute(a + self.horizon_ms + 1) > now]
            if not left:
                self.seen.removeKey(at)
                continue
            if len(left) < len(digests):
                self.seen.updateValue(at, tuple(map(list, zip(*left))))
            oldest = min(a for _, a in left) if oldest is None else min(oldest, *(a for _, a in left))
        if oldest is not None:
            self._timer(oldest)
        return iter(())

    def close(self) -> None:
        pass


def dedupe_redelivered(records: DataFrame, horizon: str = "1 hour", lag: str = "0 seconds", buckets: int = BUCKETS) -> DataFrame:
    """First arriving copy of each non-null value; copies within ``horizon`` after it dropped.

    A value is forgotten, to the minute, once the stream has reached ``horizon`` after its first arrival. If
    topic partitions lag behind each other, copies are recognised for ``lag`` longer. A value not
    seen before is never dropped, however late its partition is.
    """
    _use_keyed_state(records.sparkSession)
    digest = F.unhex(F.sha2("value", 256))
    # The time column sets the watermark and is then left out: Spark would drop late rows by it.
    staged = (records.where(F.col("value").isNotNull()).withWatermark("timestamp", lag)
              .select(F.pmod(F.xxhash64(digest), F.lit(buckets)).alias("bucket"), digest.alias("digest"),
                      "topic", "partition", "offset", F.unix_millis("timestamp").alias("arrival_ms"),
                      F.make_valid_utf8(F.col("value").cast("string")).alias("value")))
    horizon_ms = int(pd.Timedelta(horizon).total_seconds() * 1000)
    return staged.groupBy("bucket").transformWithStateInPandas(_FirstCopies(horizon_ms), KEPT, "Append", "eventTime")


class _Sessions(StatefulProcessor):
    """Per hash bucket of clients, their open sessions: first and last request in microseconds, and their number.

    A state entry holds the sessions of all clients with the same ``part``, so that a large batch is joined with them
    as a whole, not client by client.
    """

    def __init__(self, gap_us: int):
        self.gap_us = gap_us

    def init(self, handle) -> None:
        self.handle = handle
        self.open = handle.getMapState("open", "part int", "hosts array<string>, firsts array<bigint>, "
                                                           "lasts array<bigint>, requests array<bigint>")

    def _load(self, part):
        return self._frame(part, self.open.getValue((part,)) if self.open.containsKey((part,)) else ((), (), (), ()))

    @staticmethod
    def _frame(part, columns):
        spans = pd.DataFrame(dict(zip(_SPAN, map(list, columns)))).astype(_SPAN)
        return spans.assign(part=part)

    def _store(self, part, spans):
        self.open.updateValue((part,), tuple(spans[c].tolist() for c in _SPAN))

    def _timer(self, last_us):
        self.handle.registerTimer(_next_minute((int(last_us) + self.gap_us) // 1000 + 1))

    def _joined(self, spans):
        """Spans of the same client that are no further apart than the gap, as one."""
        spans = spans.sort_values(["part", "host", "first"], ignore_index=True)
        so_far = spans.groupby("host")["last"].cummax().shift()
        opens = (spans["host"] != spans["host"].shift()) | (spans["first"] - so_far > self.gap_us)
        return spans.groupby(opens.cumsum()).agg(
            {"host": "first", "first": "min", "last": "max", "requests": "sum", "part": "first"})

    @staticmethod
    def _changes(spans, closed, merged):
        time = lambda us: pd.to_datetime(us, unit="us", utc=True)
        return pd.DataFrame({"host": spans["host"], "session_start": time(spans["first"]), "session_end": time(spans["last"]),
                             "requests": spans["requests"], "closed": closed, "merged": merged})

    def handleInputRows(self, key, rows, timerValues):
        new = pd.concat([self._joined(frame[["host", "part"]].assign(first=frame["at_us"], last=frame["at_us"], requests=1))
                         for frame in rows])
        before = pd.concat([self._load(int(part)) for part in new["part"].unique()])
        now = self._joined(pd.concat([before, new]))
        for part, spans in now.groupby("part"):
            self._store(int(part), spans)
        self._timer(now["last"].min())
        index = lambda spans, *columns: pd.MultiIndex.from_frame(spans[["host", "first", *columns]])
        yield self._changes(now[~index(now, "last", "requests").isin(index(before, "last", "requests"))], False, False)
        yield self._changes(before[~index(before).isin(index(now))], False, True)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        now, oldest = timerValues.getCurrentWatermarkInMs(), []
        for (part,), columns in list(self.open.iterator()):
            spans = self._frame(part, columns)
            over = (spans["last"] + self.gap_us) // 1000 < now
            left = spans[~over]
            if len(left):
                oldest.append(left["last"].min())
            if over.any():
                self._store(part, left) if len(left) else self.open.removeKey((part,))
                yield self._changes(spans[over], True, False)
        if oldest:
            self._timer(min(oldest))

    def close(self) -> None:
        pass


def session_changes(landed: DataFrame, gap_seconds: int = 1800, delay: str = "1 hour", buckets: int = BUCKETS) -> DataFrame:
    """Changes to client sessions: a row whenever a session starts, grows, closes or is merged into an earlier one.

    A session is closed once the stream has reached ``gap_seconds`` after its last request, with ``delay``
    for late ones; requests later than that are left out. The last row of each ``host`` and
    ``session_start`` holds; if it is ``merged``, the session is part of one that starts earlier. Rows
    without a host are left out.
    """
    _use_keyed_state(landed.sparkSession)
    staged = (landed.where(F.col("host").isNotNull()).withWatermark("datetime", delay)
              .select(F.pmod(F.xxhash64("host"), F.lit(buckets)).alias("bucket"), F.pmod(F.crc32("host"), F.lit(PARTS)).cast("int").alias("part"),
                      "host", "datetime", F.unix_micros("datetime").alias("at_us")))
    return staged.groupBy("bucket").transformWithStateInPandas(
        _Sessions(gap_seconds * 1_000_000), SESSION_CHANGES, "Update", "eventTime")
