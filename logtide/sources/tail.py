"""Streaming lines appended to growing log files (Python Data Source API).

Spark's file source takes each file once and ignores later appends, so growing
files need their own source. The offset lists every file of a log by its inode: the one being
written and the rotated ones beside it, with the byte position after the last line taken. Each
micro-batch plans the new complete lines of every file in ranges; executors read
those ranges, so the files must be on storage every executor can read.

* Only complete lines are emitted; a partial last line waits for its LF. The last line of a rotated
  file may lack one; it is taken once a later file of the log has lines.
* A restart resumes from the checkpointed offsets.
* A rotated file is followed under its new name, whether or not the next file exists yet. A
  file that came and was rotated between two batches is read whole. Rotated files that
  exist before the first batch are history and not read.
* Rotation may also copy a file and empty it: the copy is read from where the original was left.
* A file written anew restarts from its beginning. It shows by a shorter file, or by other bytes
  before the last offset if the file has grown again.
* A file that is gone before its end was seen may have taken lines with it. The stream then stops, or
  goes on with a warning if the option ``failOnDataLoss`` is false. Compressing files at once when
  they are rotated causes that; leave the newest rotated file uncompressed.

Lines split on LF only; a CR before it stays in the line. ``file_path`` names the log a line was
written to, also if it is read from the rotated file.
"""

import glob
import hashlib
import os
import sys
import warnings
from fnmatch import fnmatch

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "file_path string, value string"
COMPRESSED = (".gz", ".bz2", ".xz", ".zst", ".zip", ".Z")
_CHUNK, _RANGE = 4 << 20, 128 << 20


def _complete_end(path: str, size: int) -> int:
    """Byte position just after the last LF of the file (0 when it has none)."""
    with open(path, "rb") as f:
        pos = size
        while pos > 0:
            start = max(0, pos - (1 << 16))
            f.seek(start)
            cut = f.read(pos - start).rfind(b"\n")
            if cut >= 0:
                return start + cut + 1
            pos = start
    return 0


def _mark(path: str, end: int) -> str:
    """Digest of the last bytes before ``end``, to tell whether a file still holds what was read."""
    with open(path, "rb") as f:
        f.seek(max(0, end - 256))
        return hashlib.sha256(f.read(min(end, 256))).hexdigest()


def _after_line(path: str, pos: int, end: int) -> int:
    """The first position from ``pos`` on that follows a LF, or ``end``."""
    with open(path, "rb") as f:
        f.seek(pos - 1)
        while pos <= end:
            chunk = f.read(1 << 16)
            cut = chunk.find(b"\n")
            if cut >= 0 or not chunk:
                return min(end, pos + cut) if chunk else end
            pos += len(chunk)
    return end


class FileRange(InputPartition):
    """Whole lines between two byte positions of one file (``key``: folder and inode) of the log ``path``."""

    def __init__(self, path: str, key: str, start: int, end: int):
        self.path, self.key, self.start, self.end = path, key, start, end


class TailReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.pattern = options["path"]
        self.strict = str(options.get("failOnDataLoss", "true")).lower() != "false"

    def initialOffset(self) -> dict:
        return {}

    def _log_of(self, path: str) -> str:
        """The log that a file belongs to: access.log for access.log.1 and access-20260302.log."""
        folder, name = os.path.split(path)
        wanted = os.path.basename(self.pattern)
        for cut in range(len(name), 0, -1):
            if fnmatch(name[:cut], wanted):
                return os.path.join(folder, name[:cut])
        return os.path.join(folder, wanted)

    def _files(self) -> dict:
        """Log, path and size of every uncompressed file of the logs, by folder and inode, newest first."""
        root, extension = os.path.splitext(self.pattern)
        found = []
        for path in {path for pattern in (self.pattern, self.pattern + "*", f"{root}-*{extension}*") for path in glob.glob(pattern)}:
            try:
                stat = os.stat(path)
            except FileNotFoundError:
                continue
            if not path.endswith(COMPRESSED):
                log = self._log_of(path)
                found.append((-stat.st_mtime_ns, path != log, path, log, f"{os.path.dirname(path)}:{stat.st_ino}", stat.st_size))
        return {key: (log, path, size) for *_, path, log, key, size in sorted(found)}

    def latestOffset(self) -> dict:
        state, later = {}, set()
        for key, (log, path, size) in self._files().items():
            try:
                end, current = _complete_end(path, size), path == log
                # Nothing is added to a rotated file once a later one has lines.
                written = current or log not in later
                end = end if written else size
                state[key] = {"log": log, "end": end, "mark": _mark(path, end), "current": current, "written": written,
                              "copy": not current and self._starts_like(log, path, end)}
            except FileNotFoundError:
                continue
            if end:
                later.add(log)
        return {"files": dict(reversed(state.items()))}

    @staticmethod
    def _starts_like(log: str, path: str, end: int) -> bool:
        """True if ``path`` may be a copy of the log, made to empty the log next."""
        return end > 0 and os.path.exists(log) and os.stat(log).st_size >= end and _mark(log, end) == _mark(path, end)

    def partitions(self, start: dict, end: dict):
        parts, before, found = [], start.get("files"), self._files()
        for key, now in end["files"].items():
            if before is None and not now["current"]:
                continue
            if key not in found:
                self._lost(now["log"], key)
                continue
            first = self._first(found[key][1], key, now, before or {}, end["files"])
            parts += self._ranges(now["log"], found[key][1], key, first, now["end"])
        for key, last in (before or {}).items():
            if last["written"] and key not in end["files"]:
                self._lost(last["log"], key)
        return parts

    @staticmethod
    def _first(path: str, key: str, now: dict, before: dict, files: dict) -> int:
        """Where the lines that no earlier batch has taken start."""
        def goes_on(last):
            return now["end"] >= last["end"] and _mark(path, last["end"]) == last["mark"]

        if key in before and not before[key]["copy"]:
            return before[key]["end"] if goes_on(before[key]) else 0
        # A new file beside a log that is still the same file is a copy of it.
        same = [k for k, state in files.items() if state["current"] and state["log"] == now["log"] and k in before]
        if now["current"] or not same:
            return before[key]["end"] if key in before else 0
        original, last = files[same[0]], before[same[0]]
        emptied = original["end"] < last["end"] or (original["end"] == last["end"] and original["mark"] != last["mark"]) or not now["copy"]
        return now["end"] if not emptied else last["end"] if goes_on(last) else 0

    @staticmethod
    def _ranges(log, path, key, start, end):
        while start < end:
            cut = end if end - start <= _RANGE else _after_line(path, start + _RANGE, end)
            yield FileRange(log, key, start, cut)
            start = cut

    def _lost(self, log: str, key: str) -> None:
        message = f"a file of {log} ({key}) is gone before all its lines were read"
        if self.strict:
            raise FileNotFoundError(f"{message}; set failOnDataLoss to false to go on without them")
        warnings.warn(message)

    def read(self, partition: FileRange):
        found = self._files().get(partition.key)
        if found is None:
            self._lost(partition.path, partition.key)
            return
        path = found[1]
        with open(path, "rb") as f:
            f.seek(partition.start)
            left, rest = partition.end - partition.start, b""
            while left > 0 and (chunk := f.read(min(left, _CHUNK))):
                left -= len(chunk)
                whole, found, rest = (rest + chunk).rpartition(b"\n")
                if found:
                    yield self._batch(partition.path, whole)
            if rest:
                yield self._batch(partition.path, rest)

    @staticmethod
    def _batch(path: str, lines: bytes) -> pa.RecordBatch:
        values = pa.array(lines.decode("utf-8", errors="replace").split("\n"), pa.string())
        return pa.record_batch([pa.array([path] * len(values), pa.string()), values], ["file_path", "value"])

    def commit(self, end: dict) -> None:
        pass


class TailLogFiles(DataSource):
    """``spark.readStream.format("tail_log_files").option("path", "<glob>").load()``."""

    @classmethod
    def name(cls) -> str:
        return "tail_log_files"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema):
        return TailReader(self.options)


def tail_log_files(spark, pattern: str, fail_on_data_loss: bool = True):
    """Lines appended to the logs matching ``pattern``: file_path, value.

    The source's classes travel to the Python workers by value, so executors
    need not have this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(TailLogFiles)
    return (spark.readStream.format("tail_log_files").option("path", pattern)
            .option("failOnDataLoss", str(fail_on_data_loss).lower()).load())
