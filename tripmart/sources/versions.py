"""Small documents that change in one step: which folders of a table, layer or model count right now.

Data is always written to new folders. A log beside them holds numbered JSON documents, each created once and
never changed; readers use the one with the highest number. So a change is visible as a whole or not at all,
a job that stops early leaves everything as it was, and of two jobs that change the same thing at once the
second sees what the first did and builds on it.
"""

from __future__ import annotations

import json
import os
import random
import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from tripmart.sources.storage import _hadoop_path, list_files, read_text


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with ``text``; False, and nothing changed, if ``path`` exists.

    The file appears whole. The step that creates it must fail where the name is taken: a hard link does on a
    local or mounted disk, a rename on HDFS. Object stores need a file system client that renames that way.
    """
    p, fs = _hadoop_path(spark, path)
    if fs.getScheme() == "file":
        local = p.toUri().getPath()
        os.makedirs(os.path.dirname(local), exist_ok=True)
        draft = f"{local}.{uuid.uuid4().hex}"
        with open(draft, "w", encoding="utf-8") as f:
            f.write(text)
        try:
            os.link(draft, local)
            return True
        except FileExistsError:
            return False
        finally:
            os.remove(draft)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    created = not fs.exists(p) and bool(fs.rename(draft, p))
    if not created:
        fs.delete(draft, False)
    return created


class VersionLog:
    """The numbered documents in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def latest(self) -> tuple[int, dict]:
        """Number and content of the current document; ``(0, {})`` before the first."""
        numbers = [int(n[:-5]) for n in list_files(self.spark, self.folder) if n.endswith(".json")]
        if not numbers:
            return 0, {}
        return max(numbers), json.loads(read_text(self.spark, self._path(max(numbers))))

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:020d}.json"

    def update(self, change: Callable[[dict], dict | None]) -> dict:
        """Replace the current document by ``change`` of it; returns what is current afterwards.

        ``change`` runs again on the newer document if another job was quicker, so it must do nothing else. If it
        returns None, nothing is written.
        """
        while True:
            number, state = self.latest()
            new = change(json.loads(json.dumps(state)))
            if new is None:
                return state
            if create_text(self.spark, self._path(number + 1), json.dumps(new)):
                return new
            time.sleep(random.random() / 20)


class PublishedFolder:
    """A dataset that is rebuilt as a whole: every build is a new folder, and readers use the one published last.

    Earlier builds stay for those still reading them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.log = VersionLog(spark, f"{self.root}/_log")

    def current(self) -> str | None:
        """The published folder, or None before the first."""
        return self.log.latest()[1].get("folder")

    def new(self) -> str:
        """A name for the next build."""
        return f"{self.root}/build={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def publish(self, folder: str, instead_of: str | None = "") -> bool:
        """Let readers use ``folder``; with ``instead_of`` only if that is still the published one."""
        state = self.log.update(lambda s: {"folder": folder} if instead_of == "" or s.get("folder") == instead_of else None)
        return state.get("folder") == folder

    def build(self, write: Callable[[str], object]) -> str:
        """Write a new build and publish it."""
        folder = self.new()
        write(folder)
        self.publish(folder)
        return folder
