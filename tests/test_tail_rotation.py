"""Growing files that are rotated or written anew while they are read. The lines are made up for the test."""

import json
import os
import shutil

import pytest

from logtide.sources import tail
from logtide.sources.tail import TailReader


def _read(reader, start, end):
    return [line for part in reader.partitions(start, end) for batch in reader.read(part) for line in batch.column("value").to_pylist()]


def _batches(reader, *steps):
    """Lines of the first batch, then of one batch after each step."""
    now = reader.latestOffset()
    found = [_read(reader, reader.initialOffset(), now)]
    for step in steps:
        step()
        before, now = now, json.loads(json.dumps(reader.latestOffset()))
        found.append(_read(reader, before, now))
    return found


def test_lines_survive_rotation_between_planning_and_reading(tmp_path):
    log = tmp_path / "access.log"
    log.write_text("one\ntwo\npart")
    reader = TailReader({"path": str(tmp_path / "*.log")})
    planned = reader.latestOffset()
    os.rename(log, tmp_path / "access.log.1")
    log.write_text("new\n")
    assert _read(reader, {}, planned) == ["one", "two"]
    assert _read(reader, planned, reader.latestOffset()) == ["part", "new"]


def test_file_written_anew_past_its_old_size_is_read_from_the_start(tmp_path):
    log = tmp_path / "access.log"
    log.write_text("one\ntwo\n")
    reader = TailReader({"path": str(log)})
    before = reader.latestOffset()
    log.write_text("first line\nsecond line\n")
    now = reader.latestOffset()
    assert _read(reader, before, now) == ["first line", "second line"]
    with open(log, "a") as f:
        f.write("third\n")
    assert _read(reader, now, reader.latestOffset()) == ["third"]


@pytest.fixture
def log(tmp_path):
    return tmp_path / "access.log"


@pytest.fixture
def reader(log):
    return TailReader({"path": str(log)})


def _append(path, text):
    with open(path, "a") as f:
        f.write(text)


def _rotate(log, name="access.log.1"):
    if (log.parent / "access.log.1").exists():
        os.rename(log.parent / "access.log.1", log.parent / "access.log.2")
    os.rename(log, log.parent / name)


@pytest.mark.parametrize("name", ["access.log.1", "access-20260302.log"])
def test_new_file_comes_late(log, reader, name):
    log.write_text("one\n")
    assert _batches(
        reader, lambda: (_append(log, "two\nhal"), _rotate(log, name)), lambda: _append(log.parent / name, "f\nlast"),
        lambda: log.write_text(""), lambda: _append(log, "new\n")) == [["one"], ["two"], ["half"], [], ["last", "new"]]


def test_two_rotations_between_batches(log, reader):
    log.with_name("access.log.9").write_text("history\n")
    log.write_text("one\n")

    def twice():
        _append(log, "two\n")
        _rotate(log)
        log.write_text("middle\n")
        _rotate(log)
        log.write_text("new\n")

    first, second = _batches(reader, twice)
    assert first == ["one"] and sorted(second) == ["middle", "new", "two"]


def test_log_copied_and_emptied(log, reader):
    copy = log.with_name("access.log.1")
    log.write_text("one\ntwo\n")
    assert _batches(
        reader, lambda: copy.write_text("one\n"), lambda: (_append(log, "three\n"), shutil.copy(log, copy), log.write_text("")),
        lambda: _append(log, "new\n")) == [["one", "two"], [], ["three"], ["new"]]


def test_lost_file_is_reported(log, reader):
    log.write_text("one\n")
    lenient = TailReader({"path": str(log), "failOnDataLoss": "false"})
    lost = lambda: (_append(log, "two\n"), _rotate(log, "access.log.1.gz"))
    with pytest.raises(FileNotFoundError):
        _batches(reader, lost)
    log.write_text("one\n")
    with pytest.warns(UserWarning, match="access.log"):
        assert _batches(lenient, lost, lambda: log.write_text("new\n")) == [["one"], [], ["new"]]


def test_large_backlogs_are_split_at_lines(log, reader, monkeypatch):
    monkeypatch.setattr(tail, "_RANGE", 1000)
    monkeypatch.setattr(tail, "_CHUNK", 64)
    lines = [f"line {i} " + "é" * (i % 40) for i in range(500)]
    log.write_text("\n".join(lines) + "\n")
    now = reader.latestOffset()
    assert len(reader.partitions({}, now)) > 10 and _read(reader, {}, now) == lines
