"""Tables that several processes append to at once, without losing or repeating rows.

Each append writes its rows to a folder of its own and then claims the next version by
creating that version's commit file, which only one process can. A process that comes second
claims the version after it; its rows are written already and need no change. One commit
covers any number of tables, so readers see all its rows or none.

Layout: ``<table>/batch=<id>`` holds rows, ``commits/<version>.json`` says which count.
"""

from __future__ import annotations

import json
import os
import uuid
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstar.plans.publish import remove_path, write_counted


class Commit(NamedTuple):
    """One append: its version, key and batch, the tables' rows in it and before it, and notes."""

    version: int
    key: str
    batch: str
    rows: dict[str, int]
    before: dict[str, int]
    about: dict[str, Any]


class Staged(NamedTuple):
    """Rows that are written, but not committed yet."""

    batch: str
    rows: dict[str, int]


def create_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file that must not exist yet, whole at once; False if it does.

    Works on local disks and on file systems with atomic renames, such as HDFS.
    """
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(conf)
    system.mkdirs(target.getParent())
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
    if system.getUri().getScheme() == "file":
        local = draft.toUri().getPath()
        with open(local, "w", encoding="utf-8") as file:
            file.write(text)
        try:
            os.link(local, target.toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            os.unlink(local)
    stream = system.create(draft, False)
    stream.write(text.encode())
    stream.close()
    try:
        options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(system.getUri(), conf).rename(draft, target, options)
        return True
    except Py4JJavaError:
        system.delete(draft, False)
        if system.exists(target):
            return False
        raise


class SharedTables:
    """The tables under one folder. Any number of processes may append and read."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.root = spark, folder.rstrip("/")
        self._known: list[Commit] = []

    def _text(self, version: int) -> str | None:
        """A commit file's text; None before it exists."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits/{version:012d}.json")
        system = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not system.exists(path):
            return None
        stream = system.open(path)
        try:
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def commits(self) -> list[Commit]:
        """All commits so far, in order. Only new ones are read."""
        if not self._known and self._text(0) is not None:
            texts = self.spark.read.text(f"{self.root}/commits", wholetext=True).collect()
            self._known = sorted(Commit(**json.loads(r["value"])) for r in texts)
        while (text := self._text(len(self._known))) is not None:
            self._known.append(Commit(**json.loads(text)))
        return self._known

    def find(self, key: str) -> Commit | None:
        return next((c for c in self.commits() if c.key == key), None)

    def stage(self, tables: dict[str, DataFrame], to: Staged | None = None) -> Staged:
        """Write rows that a later ``commit`` makes visible, together with those staged ``to``."""
        batch, rows = to or (f"b{uuid.uuid4().hex}", {})
        written = {name: write_counted(df, f"{self.root}/{name}/batch={batch}") for name, df in tables.items()}
        return Staged(batch, rows | written)

    def commit(self, key: str, staged: Staged, about: dict[str, Any] | None = None, after: int | None = None) -> bool:
        """Make staged rows visible, once for each key; False if they were not needed.

        With ``after``, the commit must directly follow that many others, for rows that were
        made from what the tables held then. Rows that aren't needed are removed again.
        """
        while True:
            known = self.commits()
            if any(c.key == key for c in known) or after not in (None, len(known)):
                for name in staged.rows:
                    remove_path(self.spark, f"{self.root}/{name}/batch={staged.batch}")
                return False
            totals = dict(known[-1].before) if known else {}
            for name, count in (known[-1].rows if known else {}).items():
                totals[name] = totals.get(name, 0) + count
            made = Commit(len(known), key, staged.batch, staged.rows, totals, about or {})
            if create_new(self.spark, f"{self.root}/commits/{made.version:012d}.json", json.dumps(made._asdict())):
                return True

    def append(self, key: str, tables: dict[str, DataFrame], about: dict[str, Any] | None = None) -> bool:
        """Append to several tables at once; False if that was done before under this key."""
        return self.find(key) is None and self.commit(key, self.stage(tables), about)

    def staged(self, name: str, staged: Staged) -> DataFrame:
        """One table's rows of a staged batch alone."""
        return self.spark.read.parquet(f"{self.root}/{name}/batch={staged.batch}")

    def read(self, name: str, *also: Staged) -> DataFrame | None:
        """A table's rows, with those of staged batches; None if it has had none yet.

        Adds ``batch`` and ``before``, the number of rows that earlier commits hold.
        """
        counted = [(c.batch, c.before.get(name, 0)) for c in self.commits() if name in c.rows]
        counted += [(s.batch, None) for s in also if name in s.rows]
        if not counted:
            return None
        rows = self.spark.read.option("basePath", f"{self.root}/{name}").parquet(
            *[f"{self.root}/{name}/batch={batch}" for batch, _ in counted])
        # One small row per commit.
        return rows.join(F.broadcast(self.spark.createDataFrame(counted, "batch string, before bigint")), "batch")
