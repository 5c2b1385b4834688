"""Fact tables on plain parquet with atomic, restartable appends.

A fact table is a folder of *runs*.  Each run is written by one Spark job into
its own sub-folder and becomes visible only when a marker is added to the
table's commit log afterwards:

    <path>/data/<seq>-<key>/part-*.parquet     one folder per run
    <path>/_commits/<seq>.<kind>.<key>         empty marker, written last

`kind` is `base` (a whole table), `append` (rows added after the latest base)
or `patch` (the complete new content of some partitions, replacing them).
Readers see the last base and the commits after it, so a job that stops
part-way through its write leaves no partial rows visible.

A table given a date column is stored partitioned by that date's calendar year,
or by periods of several years for sparse data (`year=YYYY` folders hold the
period starting in YYYY).  A keyed upsert or repair then rewrites only the years
that hold changed rows, as a patch, and the greatest date is read from the
latest year alone.  A table given a catalog name is readable by it, see
`sources/catalog.py`.  A restart computes the same sequence
number and key, overwrites the unfinished folder and commits it.  Markers are
single small files, which object stores and HDFS both create atomically.
A table has one writer at a time (the scheduled run); readers may run alongside.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.catalog import point_to


@dataclass(frozen=True)
class Commit:
    seq: int
    kind: str
    key: str

    @property
    def name(self) -> str:
        return f"{self.seq:08d}.{self.kind}.{self.key}"

    @property
    def folder(self) -> str:
        return f"{self.seq:08d}-{self.key}"


class FactTable:
    #: Name of the partition folders.
    part = "year"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 date_col: str | None = None, period_years: int = 1, name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.date_col = date_col
        self.period_years = period_years
        self.name = name
        self._made: set[Commit] = set()

    def period_of(self, date: Column) -> Column:
        """The partition value of a date: the first calendar year of its period."""
        n = self.period_years
        year = F.year(date)
        return year if n == 1 else (F.floor(year / n) * n).cast("int")

    # -- storage helpers (Hadoop FileSystem, so any cluster filesystem works) --
    def _fs_path(self, sub: str = ""):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path + (("/" + sub) if sub else ""))
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def commits(self) -> list[Commit]:
        p, fs = self._fs_path("_commits")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            seq, kind, key = st.getPath().getName().split(".", 2)
            out.append(Commit(int(seq), kind, key))
        return sorted(out, key=lambda c: c.seq)

    def visible(self) -> list[Commit]:
        commits = self.commits()
        bases = [i for i, c in enumerate(commits) if c.kind == "base"]
        return commits[bases[-1]:] if bases else []

    def exists(self) -> bool:
        return bool(self.visible())

    def _children(self, sub: str) -> list[str]:
        p, fs = self._fs_path(sub)
        if not fs.exists(p):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())

    def layout(self) -> dict[str, list[str]]:
        """Visible data folders per partition (one key, "", for an unpartitioned table)."""
        out: dict[str, list[str]] = {}
        for c in self.visible():
            folder = f"data/{c.folder}"
            parts = ([d for d in self._children(folder) if d.startswith(self.part + "=")]
                     if self.date_col else [""])
            for part in parts:
                leaf = f"{self.path}/{folder}" + (f"/{part}" if part else "")
                if c.kind == "patch":
                    out[part] = [leaf]
                else:
                    out.setdefault(part, []).append(leaf)
        return out

    def nothing(self) -> DataFrame:
        """No rows, with the table's columns."""
        return self.spark.createDataFrame([], self.schema)

    def before(self, key: str) -> DataFrame | None:
        """The rows of the latest base, leaving out newest ones written under `key`; None without any.

        A run that builds on the table's last state can so be repeated: it starts from what it found.
        Only for tables without a date column.
        """
        bases = [c for c in self.commits() if c.kind == "base"]
        while bases and bases[-1].key == key:
            bases.pop()
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/data/{bases[-1].folder}") if bases else None

    def years(self) -> list[int]:
        """Stored partition values (first years of their periods), ascending."""
        return sorted(int(k.split("=", 1)[1]) for k in self.layout() if k)

    def read(self, years: list[int] | None = None) -> DataFrame:
        """The visible rows, optionally only those of some years (partition pruning by path)."""
        lay = self.layout()
        if years is not None:
            wanted = {f"{self.part}={y}" for y in years}
            lay = {k: v for k, v in lay.items() if k in wanted}
        paths = [p for v in lay.values() for p in v]
        if not paths:
            return self.nothing()
        return self.spark.read.schema(self.schema).parquet(*paths)

    def appended(self) -> DataFrame:
        """The visible rows that were added since their partition was last written as a whole."""
        runs = tuple(f"{self.path}/data/{c.folder}" for c in self.visible() if c.kind == "append")
        leaves = [leaf for leaves in self.layout().values() for leaf in leaves if leaf.startswith(runs)]
        return self.spark.read.schema(self.schema).parquet(*leaves) if leaves else self.nothing()

    def latest_year_rows(self) -> DataFrame:
        """Rows of the latest stored year: enough to find the greatest date."""
        ys = self.years()
        return self.read(ys[-1:]) if self.date_col else self.read()

    def _write(self, df: DataFrame, kind: str, key: str, validate=None) -> Commit:
        commits = self.commits()
        commit = Commit((commits[-1].seq + 1) if commits else 1, kind, key)
        folder = f"{self.path}/data/{commit.folder}"
        self._made.add(commit)
        rows = df.select([f.name for f in self.schema.fields])
        # Static overwrite replaces the run folder as a whole, so a restart never keeps
        # partitions left by an interrupted attempt, whatever the session's default mode.
        if self.date_col:
            # rebalance: adaptive execution groups rows by period into right-sized tasks
            # (large periods are split, small ones merged), so each period gets few files
            (rows.withColumn(self.part, self.period_of(F.col(self.date_col))).hint("rebalance", self.part)
             .write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy(self.part).parquet(folder))
        else:
            rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
        if validate is not None:
            validate(self.spark.read.schema(self.schema).option("recursiveFileLookup", "true")
                     .parquet(folder))
        p, fs = self._fs_path(f"_commits/{commit.name}")
        fs.create(p, True).close()
        if self.name:
            shown = [leaf.removeprefix(f"{self.path}/data/") for leaves in self.layout().values() for leaf in leaves]
            point_to(self.spark, self.name, self.schema, f"{self.path}/data", shown or [commit.folder])
        return commit

    def write_base(self, df: DataFrame, key: str = "base", validate=None) -> Commit:
        """Replace the whole table.  `validate(written)` may raise to keep the run uncommitted."""
        return self._write(df, "base", key, validate)

    def append(self, df: DataFrame, key: str) -> Commit:
        """Add rows after the current base; the run key should identify the run's input."""
        if not self.exists():
            raise RuntimeError(f"{self.path}: append before any base was written")
        return self._write(df, "append", key)

    def patch(self, df: DataFrame, key: str) -> Commit:
        """Replace whole partitions: `df` holds the complete new rows of every year it touches."""
        if not self.date_col:
            raise ValueError(f"{self.path}: patches need a partitioned table")
        if not self.exists():
            raise RuntimeError(f"{self.path}: patch before any base was written")
        return self._write(df, "patch", key)

    def compact(self) -> Commit:
        """Rewrite the visible rows as a new base, so reads list one folder per period again.

        The new base is written next to the old runs and becomes visible only at its
        commit marker; the old folders are left in place for readers still using them.
        """
        return self._write(self.read(), "base", "compact")

    def expire(self, keep: int = 1) -> list[Commit]:
        """Remove the runs that the newest `keep` bases have replaced; returns what was removed.

        Only runs that this object wrote itself are ever removed.  A run's marker goes before its data, and
        readers need neither, so a cleanup that stops halfway does no harm and can be repeated.
        """
        if keep < 1:
            raise ValueError("keep must be at least 1")
        bases = [c for c in self.commits() if c.kind == "base"]
        if not bases:
            return []
        oldest = bases[-keep:][0]
        replaced = sorted((c for c in self._made if c.seq < oldest.seq), key=lambda c: c.seq)
        for commit in replaced:
            for sub in (f"_commits/{commit.name}", f"data/{commit.folder}"):
                p, fs = self._fs_path(sub)
                fs.delete(p, True)
            self._made.discard(commit)
        return replaced

    def uncommitted_folders(self) -> list[str]:
        """Run folders without a commit marker (left by a stopped run)."""
        p, fs = self._fs_path("data")
        if not fs.exists(p):
            return []
        done = {c.folder for c in self.commits()}
        return sorted(st.getPath().getName() for st in fs.listStatus(p)
                      if st.getPath().getName() not in done)
