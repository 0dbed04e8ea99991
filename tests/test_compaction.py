"""Compaction of a table that a stream writes in micro-batches, on rows made up for the tests."""

from collections import Counter
from datetime import date

import pytest

from logtide.plans import streams
from logtide.sinks.compaction import CompactedTable
from logtide.streaming.sinks import write_idempotent

DAYS = [date(2026, 3, 2), date(2026, 3, 3), None]


@pytest.fixture
def landing(spark, tmp_path):
    folder, rows = str(tmp_path / "landing"), []

    def land(batch_id, *new):
        write_idempotent(spark.createDataFrame(new, "host string, event_date date").repartition(3), folder, batch_id, ["event_date"])
        rows.extend(new)

    return folder, rows, land


def test_rows_stay_through_compactions(spark, tmp_path, landing):
    folder, rows, land = landing
    table = CompactedTable(spark, folder, str(tmp_path / "compacted"))
    read = lambda: Counter(map(tuple, table.read().collect()))
    land(0, ("a", DAYS[0]), ("a", DAYS[0]), ("", DAYS[1]), (None, DAYS[1]), ("None", DAYS[2]))
    land(1, ("a", DAYS[0]), ("b", DAYS[1]))
    assert read() == Counter(rows)
    table.compact(through=0)
    assert read() == Counter(rows) and table.compacted().count() == 5 and table.compacted_through() == 0
    land(2, ("c", DAYS[0]))
    table.compact()
    assert read() == Counter(rows) and table.compacted().count() == len(rows) and table.compacted_through() == 2
    table.compact()
    assert read() == Counter(rows)
    files = [f.split("event_date=")[1].split("/") for f in table.compacted().where("event_date = '2026-03-02'").inputFiles()
             if "through-2-" in f and "2026-03-02" in f]
    assert len(files) == 1 and len(files[0]) == 2


def test_unfinished_compaction_is_not_read(spark, tmp_path, landing, monkeypatch):
    folder, rows, land = landing
    table = CompactedTable(spark, folder, str(tmp_path / "compacted"))
    land(0, ("a", DAYS[0]), ("b", DAYS[1]))
    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.compact()
    assert Counter(map(tuple, table.read().collect())) == Counter(rows)
    table.compact()
    assert Counter(map(tuple, table.read().collect())) == Counter(rows) == Counter(map(tuple, table.compacted().collect()))


def test_compacted_history_equals_the_landed_one(spark, sf001):
    landed, compacted = (job(spark, sf001) for job in (streams.land_located_records, streams.located_table_compaction))
    assert compacted.schema == landed.schema and landed.count() == compacted.count()
    assert landed.exceptAll(compacted).isEmpty()
