"""What the jobs that keep tables in a folder have finished, so that a stopped job can simply be run again.

Each finished step is a small file ``<folder>/<step>/NNNNNN-<run>.json``.  It appears under its name in one piece, after
the step has written its tables.  One job at a time may work on a folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from stationflow.sources.storage import file_system


class Ledger:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def _names(self, step: str) -> list[str]:
        fs, path, _ = file_system(self.spark, f"{self.folder}/{step}")
        if not fs.exists(path):
            return []
        return sorted(name for st in fs.listStatus(path) if (name := st.getPath().getName()).endswith(".json"))

    def _read(self, step: str, name: str) -> dict:
        fs, path, jvm = file_system(self.spark, f"{self.folder}/{step}/{name}")
        stream = fs.open(path)
        try:
            return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def last(self, step: str) -> dict | None:
        """What the latest run of ``step`` noted, or None before the first."""
        names = self._names(step)
        return self._read(step, names[-1]) if names else None

    def every(self, step: str) -> list[dict]:
        """What each run of ``step`` noted, oldest first."""
        return [self._read(step, name) for name in self._names(step)]

    def has(self, step: str, run: object) -> bool:
        """Whether ``run`` finished ``step``."""
        return any(name.split("-", 1)[1] == f"{run}.json" for name in self._names(step))

    def finish(self, step: str, run: object, **facts: object) -> None:
        """Note that ``run`` finished ``step``, with facts that JSON can hold or show as text."""
        name = f"{len(self._names(step)) + 1:06d}-{run}.json"
        fs, part, _ = file_system(self.spark, f"{self.folder}/{step}/.{uuid.uuid4().hex}")
        stream = fs.create(part, True)
        stream.write(json.dumps({"run": str(run), **facts}, default=str).encode())
        stream.close()
        fs.rename(part, file_system(self.spark, f"{self.folder}/{step}/{name}")[1])
