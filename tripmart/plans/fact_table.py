"""The trip fact as files: loads that commit in one step, compaction, and parallel and resumable loading.

A load writes its accepted trips and its rejected ones to new folders. One entry in the table's log then makes
both visible together. The log also hands out trip ids, so loads that overlap in time never share one.
"""

from __future__ import annotations

import hashlib
import math
import time
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.warehouse import ConstraintViolation, LoadCounts, to_fact_rows, trip_reasons
from tripmart.schemas import FACT_COLUMNS, FACT_SCHEMA, QUARANTINE_SCHEMA, SILVER_COLUMNS
from tripmart.sources.storage import delivered_files
from tripmart.sources.versions import VersionLog

ROUTE = ["pu_location_id", "do_location_id"]


def _log(spark: SparkSession, fact_path: str) -> VersionLog:
    return VersionLog(spark, f"{fact_path}/_log")


def committed_loads(spark: SparkSession, fact_path: str) -> list[dict]:
    """The loads readers see, oldest first.

    Each has ``folder``, ``rejected`` (folders), ``rows``, ``rejected_rows``, ``covers`` (names of what it
    loaded, if given) and ``month`` (or None).
    """
    return _log(spark, fact_path).latest()[1].get("loads", [])


def original_folders(load: dict) -> list[str]:
    """The folders a load was first written to: its own, or those that a compaction joined in it."""
    return load.get("parts", [load["folder"]])


def replaced_loads(spark: SparkSession, fact_path: str) -> list[dict]:
    """Loads of months that a later load replaced."""
    return _log(spark, fact_path).latest()[1].get("replaced", [])


def _read(spark: SparkSession, folders: list[str], schema) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact table: the accepted trips of every committed load."""
    return _read(spark, [load["folder"] for load in committed_loads(spark, fact_path)], FACT_SCHEMA)


def read_quarantine(spark: SparkSession, fact_path: str) -> DataFrame:
    """The trips that the committed loads of a fact table rejected, with their reasons."""
    return _read(spark, [f for load in committed_loads(spark, fact_path) for f in load["rejected"]], QUARANTINE_SCHEMA)


def load_history(spark: SparkSession, fact_path: str) -> DataFrame:
    """One row per committed fact load: its folder name, rows and lowest and highest trip id."""
    loads = committed_loads(spark, fact_path)
    if not loads:
        return spark.createDataFrame([], "load string, rows bigint, first_trip_id bigint, last_trip_id bigint")
    rows = spark.read.parquet(*[load["folder"] for load in loads]).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"/(load=[^/]+)/", 1).alias("load"), "trip_id"
    )
    return rows.groupBy("load").agg(
        F.count(F.lit(1)).alias("rows"), F.min("trip_id").alias("first_trip_id"), F.max("trip_id").alias("last_trip_id")
    )


def empty_fact(spark: SparkSession, fact_path: str) -> None:
    """Start the fact table afresh; ids already handed out stay used."""
    _log(spark, fact_path).update(lambda state: {"next_id": state.get("next_id", 0), "loads": []})


def reserve_trip_ids(spark: SparkSession, fact_path: str, rows: DataFrame) -> int:
    """Reserve ids for appending ``rows`` and return the first one.

    ``monotonically_increasing_id()`` puts the partition index above bit 33, so ``rows`` needs fewer than
    ``partitions << 33`` ids. A load that dies leaves a gap, never an id used twice.
    """
    needed = max(1, rows.rdd.getNumPartitions()) << 33
    state = _log(spark, fact_path).update(lambda s: {**s, "next_id": s.get("next_id", 0) + needed})
    return state["next_id"] - needed


def new_load_folder(table_path: str) -> str:
    """A fresh folder for one load; names sort by load time."""
    return f"{table_path}/load={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def load_fact(spark: SparkSession, silver: DataFrame, codes: dict[str, DataFrame], fact_path: str,
              quarantine_path: str | None = None, on_violation: str = "fail", covers: Iterable[str] = (),
              month: str | None = None) -> LoadCounts:
    """Validate silver trips, then append the accepted rows to the fact table.

    By default a first, aggregate-only pass counts rows that break a fact constraint, and a single one fails the
    load before anything is written. With ``on_violation='quarantine'`` rejected rows are written, with their
    reasons, below ``quarantine_path``. Accepted and rejected rows become visible together; row counts come from
    metrics observed during the writes. Within their files trips are sorted by route, so that reading one route
    skips most of them.

    ``covers`` names what is loaded: if another load has covered one of the names, this one adds nothing. With
    ``month`` the load replaces the one of that month.
    """
    if on_violation == "quarantine" and quarantine_path is None:
        raise ValueError("quarantine mode needs a quarantine path, or rejected trips would be lost")
    names = list(covers)

    def covered(state: dict) -> bool:
        return any(name in load["covers"] for load in state.get("loads", []) for name in names)

    if names and covered(_log(spark, fact_path).latest()[1]):
        return LoadCounts(0, 0)
    checked = trip_reasons(silver, codes)
    bad = F.size("reasons") > 0
    if on_violation != "quarantine":
        n_bad = checked.agg(F.count_if(bad)).first()[0]
        if n_bad:
            raise ConstraintViolation(f"{n_bad} silver trips break fact constraints; nothing written")
    accepted = checked.where(~bad).select(*SILVER_COLUMNS)
    first_id = reserve_trip_ids(spark, fact_path, accepted)
    load = {"folder": new_load_folder(fact_path), "rejected": [], "rejected_rows": 0, "covers": names, "month": month}
    seen_ok = Observation()
    to_fact_rows(accepted.observe(seen_ok, F.count(F.lit(1)).alias("rows")), first_id).sortWithinPartitions(*ROUTE).write.parquet(
        load["folder"])
    load["rows"] = seen_ok.get["rows"]
    if quarantine_path is not None:
        load["rejected"] = [new_load_folder(quarantine_path)]
        seen_bad = Observation()
        checked.where(bad).select(*SILVER_COLUMNS, "reasons").observe(
            seen_bad, F.count(F.lit(1)).alias("rows")).write.parquet(load["rejected"][0])
        load["rejected_rows"] = seen_bad.get["rows"]

    def add(state: dict) -> dict | None:
        if covered(state):
            return None
        loads = state.get("loads", [])
        old = [x for x in loads if month is not None and x["month"] == month]
        return {**state, "loads": [x for x in loads if x not in old] + [load], "replaced": state.get("replaced", []) + old}

    if load not in _log(spark, fact_path).update(add)["loads"]:
        return LoadCounts(0, 0)
    return LoadCounts(load["rows"], load["rejected_rows"])


def load_in_parallel(spark: SparkSession, deliveries: dict[str, DataFrame], codes: dict[str, DataFrame], fact_path: str,
                     quarantine_path: str, at_once: int = 4) -> LoadCounts:
    """Load several deliveries of silver trips, ``at_once`` at a time, each under its name and at most once.

    If some fail, the others are still loaded; then the first failure is raised. A further call loads what is missing.
    """
    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(load_fact, spark, silver, codes, fact_path, quarantine_path, "quarantine", [name])
                   for name, silver in deliveries.items()]
    counts = [r.result() for r in running]
    return LoadCounts(sum(c.accepted for c in counts), sum(c.rejected for c in counts))


def resumable_load(spark: SparkSession, silver_path: str, codes: dict[str, DataFrame], fact_path: str, quarantine_path: str,
                   units: int = 8, stop_after: int | None = None, at_once: int = 4) -> DataFrame:
    """Load a folder of silver trips in about ``units`` groups of files; a restarted call loads only what is left.

    The log knows each file by its name, size and time, so every file is loaded once, whatever the groups were,
    and files delivered later are loaded by the next call. ``at_once`` groups are loaded at a time, since the few
    files of one would leave most of a cluster idle. ``stop_after`` stops after that many groups, as an
    interrupted run would. Returns the fact.
    """
    done = {name for load in committed_loads(spark, fact_path) for name in load["covers"]}
    files = {hashlib.sha1(f.encode()).hexdigest(): f.rsplit(" ", 2)[0]
             for f in delivered_files(spark, silver_path) if f.rsplit(" ", 2)[0].endswith(".parquet")}
    left = [name for name in files if name not in done]
    size = max(1, math.ceil(len(files) / units))
    groups = [left[at:at + size] for at in range(0, len(left), size)]

    def load(names: list[str]) -> None:
        load_fact(spark, spark.read.parquet(*[files[name] for name in names]), codes, fact_path, quarantine_path, "quarantine", names)

    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(load, names) for names in groups[:stop_after]]
    for r in running:
        r.result()
    if len(running) < len(groups):
        raise InterruptedError(f"load stopped after {len(running)} groups of files")
    return read_fact(spark, fact_path)


def _sizes(spark: SparkSession, folder: str) -> list[int]:
    """Bytes of each data file in a folder."""
    return [int(f.rsplit(" ", 2)[1]) for f in delivered_files(spark, folder) if f.rsplit(" ", 2)[0].endswith(".parquet")]


def compact_fact(spark: SparkSession, fact_path: str, file_bytes: int = 256 << 20) -> int:
    """Rewrite the loads with small files into files of about ``file_bytes``; returns how many files that saves.

    Loads whose files average half that size or more stay as they are, so a table that grows is not rewritten over
    and over. The new files are dealt by route. Rows keep all their values. Readers switch to the new files in
    one step; loads that commit meanwhile are kept. If another job replaced one of the rewritten loads, nothing
    changes. Loads of months are left alone, since a month may be replaced. Old files stay for those still reading.
    """
    sizes = {load["folder"]: _sizes(spark, load["folder"]) for load in committed_loads(spark, fact_path) if load["month"] is None}
    old = [load for load in committed_loads(spark, fact_path)
           if load["folder"] in sizes and sum(sizes[load["folder"]]) < len(sizes[load["folder"]]) * file_bytes / 2]
    before = sum(len(sizes[load["folder"]]) for load in old)
    files = max(1, math.ceil(sum(sum(sizes[load["folder"]]) for load in old) / file_bytes))
    if before <= files:
        return 0
    folder = new_load_folder(fact_path)
    rows = spark.read.parquet(*[load["folder"] for load in old]).select(*FACT_COLUMNS)
    # The ids let one busy route spread over several files.
    rows.repartitionByRange(files, *ROUTE, "trip_id").sortWithinPartitions(*ROUTE, "trip_id").write.parquet(folder)
    new = {"folder": folder, "month": None, "rows": sum(load["rows"] for load in old),
           **{k: [x for load in old for x in load[k]] for k in ("rejected", "covers")}, "rejected_rows": sum(load["rejected_rows"] for load in old),
           "parts": [x for load in old for x in original_folders(load)]}
    written = spark.read.parquet(folder).count()
    if written != new["rows"]:
        raise RuntimeError(f"compaction wrote {written} of {new['rows']} rows; the table is unchanged")

    def switch(state: dict) -> dict | None:
        if any(load not in state["loads"] for load in old):
            return None
        return {**state, "loads": [new] + [load for load in state["loads"] if load not in old]}

    return before - len(_sizes(spark, folder)) if new in _log(spark, fact_path).update(switch)["loads"] else 0
