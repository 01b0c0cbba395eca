"""The fact table under overlapping, failing and repeated loads, compaction, and layers rebuilt while read."""

import os
import threading

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from tests.rows import code_tables, raw_trips
from tripmart.operators.cleaning import clean_trips
from tripmart.plans import fact_table
from tripmart.plans.fact_table import compact_fact, load_fact, load_in_parallel, read_fact, read_quarantine
from tripmart.sources.versions import PublishedFolder, VersionLog, create_text


@pytest.fixture()
def places(scratch):
    return os.path.join(scratch, "fact"), os.path.join(scratch, "rejected")


def silver(spark, *totals):
    """One accepted trip per total; vendor 5 is unknown, so a negative total stands for a rejected trip."""
    return clean_trips(raw_trips(spark, *[{"total_amount": abs(float(t)), "VendorID": 1 if t > 0 else 5} for t in totals]))


def totals(df):
    return sorted(float(r.total_amount) for r in df.collect())


def test_a_file_is_created_once(spark, scratch):
    path, won = os.path.join(scratch, "log", "1"), []
    threads = [threading.Thread(target=lambda i=i: won.append(i) if create_text(spark, path, str(i)) else None) for i in range(16)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert len(won) == 1 and open(path).read() == str(won[0])
    assert os.listdir(os.path.dirname(path)) == ["1"]


def test_changes_made_at_once_all_count(spark, scratch):
    log = VersionLog(spark, os.path.join(scratch, "log"))
    threads = [threading.Thread(target=lambda i=i: log.update(lambda s: {"n": [*s.get("n", []), i]})) for i in range(12)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    number, state = log.latest()
    assert number == 12 and sorted(state["n"]) == list(range(12))
    assert log.update(lambda s: None) == state


def test_overlapping_loads_share_no_id(spark, places):
    fact, rejected = places
    parts = {f"part {i}": silver(spark, *range(10 * i + 1, 10 * i + 10), -(i + 1)) for i in range(4)}
    counts = load_in_parallel(spark, parts, code_tables(spark), fact, rejected)
    assert (counts.accepted, counts.rejected) == (36, 4)
    assert read_fact(spark, fact).select("trip_id").distinct().count() == read_fact(spark, fact).count() == 36
    assert totals(read_quarantine(spark, fact)) == [1, 2, 3, 4]
    again = load_in_parallel(spark, parts, code_tables(spark), fact, rejected)
    assert (again.accepted, read_fact(spark, fact).count()) == (0, 36)


def test_a_load_that_stops_between_its_writes_leaves_neither(spark, places, monkeypatch):
    fact, rejected = places
    load_fact(spark, silver(spark, 1), code_tables(spark), fact, rejected, "quarantine", ["first"])
    real = fact_table.new_load_folder

    def fail(path):
        if path == rejected:
            raise OSError("disk lost")
        return real(path)

    monkeypatch.setattr(fact_table, "new_load_folder", fail)
    with pytest.raises(OSError, match="disk lost"):
        load_fact(spark, silver(spark, 2, -3), code_tables(spark), fact, rejected, "quarantine", ["second"])
    assert len(os.listdir(fact)) == 3  # two loads' files and the log
    assert (totals(read_fact(spark, fact)), read_quarantine(spark, fact).count()) == ([1], 0)
    monkeypatch.setattr(fact_table, "new_load_folder", real)
    load_fact(spark, silver(spark, 2, -3), code_tables(spark), fact, rejected, "quarantine", ["second"])
    assert (totals(read_fact(spark, fact)), totals(read_quarantine(spark, fact))) == ([1, 2], [3])


def test_one_failing_delivery_leaves_the_others(spark, places):
    fact, rejected = places
    broken = silver(spark, 5).withColumn("total_amount", F.raise_error(F.lit("unreadable")).cast("double"))
    with pytest.raises(Exception, match="unreadable"):
        load_in_parallel(spark, {"a": silver(spark, 1), "b": broken, "c": silver(spark, 3)}, code_tables(spark), fact, rejected)
    assert totals(read_fact(spark, fact)) == [1, 3]


def test_compaction_changes_no_row(spark, places, monkeypatch):
    fact, rejected = places
    for i in range(5):
        load_fact(spark, silver(spark, i + 1, 7, 7, -9).repartition(3), code_tables(spark), fact, rejected, "quarantine", [str(i)])
    before, bad = rows_of_spark(read_fact(spark, fact)), rows_of_spark(read_quarantine(spark, fact))
    reader = read_fact(spark, fact)
    real = fact_table._sizes

    def load_meanwhile(session, folder):  # another job commits while the new files are written
        monkeypatch.setattr(fact_table, "_sizes", real)
        load_fact(spark, silver(spark, 100), code_tables(spark), fact, rejected, "quarantine", ["meanwhile"])
        return real(session, folder)

    monkeypatch.setattr(fact_table, "_sizes", load_meanwhile)
    assert compact_fact(spark, fact) > 0
    assert rows_of_spark(reader) == before  # the old files stay for those reading them
    assert rows_of_spark(read_fact(spark, fact).where("total_amount <> 100")) == before
    assert rows_of_spark(read_quarantine(spark, fact)) == bad
    assert read_fact(spark, fact).count() == sum(before.values()) + 1
    compact_fact(spark, fact)
    assert compact_fact(spark, fact) == 0
    load_fact(spark, silver(spark, 1), code_tables(spark), fact, rejected, "quarantine", ["3"])  # known from before
    load_fact(spark, silver(spark, 200), code_tables(spark), fact, rejected, "quarantine", ["new"])
    rows = read_fact(spark, fact)
    assert rows.count() == sum(before.values()) + 2 == rows.select("trip_id").distinct().count()


def test_a_stopped_or_overtaken_compaction_changes_nothing(spark, places, monkeypatch):
    fact, rejected = places
    for i in range(3):
        load_fact(spark, silver(spark, i + 1), code_tables(spark), fact, rejected, "quarantine")
    before = rows_of_spark(read_fact(spark, fact))
    with monkeypatch.context() as m:
        m.setattr(VersionLog, "update", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            compact_fact(spark, fact)
    assert rows_of_spark(read_fact(spark, fact)) == before
    update = VersionLog.update

    def overtaken(log, change):
        monkeypatch.setattr(VersionLog, "update", update)
        compact_fact(spark, fact)
        return update(log, change)

    monkeypatch.setattr(VersionLog, "update", overtaken)
    assert compact_fact(spark, fact) == 0
    assert rows_of_spark(read_fact(spark, fact)) == before


def test_one_route_lies_in_few_files(spark, places):
    fact, rejected = places
    zones = [(i, f"Zone {i}", 1) for i in range(1, 41)]
    trips = clean_trips(raw_trips(spark, *[{"PULocationID": i % 40 + 1, "DOLocationID": i // 40 % 40 + 1} for i in range(3_200)]))
    for part in range(4):
        load_fact(spark, trips.repartition(4), code_tables(spark, zones), fact, rejected, "quarantine", [str(part)])
    compact_fact(spark, fact, file_bytes=30_000)
    folder = fact_table.committed_loads(spark, fact)[0]["folder"]
    files = [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")]
    place = pq.read_schema(files[0]).get_field_index("pu_location_id")
    ranges = [pq.ParquetFile(f).metadata.row_group(0).column(place).statistics for f in files]
    assert len(files) >= 4 and sum(r.min <= 7 <= r.max for r in ranges) <= 2


def test_readers_keep_their_layer_during_a_rebuild(spark, scratch):
    layer = PublishedFolder(spark, os.path.join(scratch, "layer"))
    assert layer.current() is None
    layer.build(spark.range(3).write.parquet)
    reading = spark.read.parquet(layer.current())
    with pytest.raises(Exception, match="broken"):
        layer.build(spark.range(9).select(F.raise_error(F.lit("broken")).cast("int").alias("id")).write.parquet)
    assert spark.read.parquet(layer.current()).count() == 3
    old = layer.current()
    layer.build(spark.range(5).write.parquet)
    assert (reading.count(), spark.read.parquet(layer.current()).count()) == (3, 5)
    assert not layer.publish(old, instead_of=old)
