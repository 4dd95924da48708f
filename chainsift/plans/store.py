"""Table store with atomic multi-table commits on plain Parquet.

Every table lives in its own folder.  A batch is written in attempts, and each
attempt has a partition of its own (``_batch_id=<batch>@<attempt>``).  After
all tables of a batch are written, one row naming the attempt is appended to
``_commits``.  Readers see the rows of each batch's last committed attempt
alone, so a batch that failed half way stays invisible and can be run again,
and a replay that writes fewer rows leaves none of the earlier ones behind.

Tables may be declared: their columns are then kept in ``_layouts``, so that
they exist, typed, before their first row, reads never have to merge the
schemas of all files, and later layouts can only add columns.

Many small batches make reads slow.  :meth:`TableStore.compact` writes their
rows anew, each with the batch it came from, and then names the new attempt as
the last one of all these batches in one append to ``_commits``.  So a reader
sees each row once at any moment, and a compaction that fails stays invisible.

The store lives in a shared folder (on a cluster: under the checkpoint
folder), so it survives the loss of any executor.
"""

from __future__ import annotations

import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "_batch_id"
#: Batch that a compacted row came from; null in all other rows.
ORIGIN_COL = "_origin_batch"
COMMITS_SCHEMA = f"batch string, {BATCH_COL} string, committed_epoch double"
#: Bytes of a compacted file, and of a batch that is left as it is.
FILE_BYTES, LARGE_BATCH_BYTES = 256 << 20, 4 << 30
#: Read errors that mean that a table was never written.
NOT_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
WRITERS = 8


def parallel(fn, items: list) -> list:
    """Run ``fn`` over ``items`` on a small thread pool (concurrent Spark
    jobs); re-raises the first failure."""
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(WRITERS, len(items))) as pool:
        return list(pool.map(fn, items))


COMMITS = "_commits"
LAYOUTS = "_layouts"
LAYOUTS_SCHEMA = ("table_name string, columns array<struct<name:string,type:string,is_base:boolean>>, "
                  "latest_by array<string>, version double")


@dataclass(frozen=True)
class Layout:
    """Columns of a stored table as (name, type, is_base).

    With ``latest_by`` the table shows one row per value of its first column:
    the one with the greatest values of these columns.  Those that are not
    among ``columns`` are stored but not shown."""

    columns: tuple
    latest_by: tuple = ()

    @property
    def names(self) -> list[str]:
        return [name for name, *_ in self.columns]

    @property
    def stored(self) -> list[tuple[str, str]]:
        hidden = [(name, "string") for name in self.latest_by if name not in self.names]
        return [(name, kind) for name, kind, _ in self.columns] + hidden

    @property
    def schema(self) -> str:
        hidden = f"{ORIGIN_COL} string, {BATCH_COL} string"
        return ", ".join([*(f"`{name}` {kind}" for name, kind in self.stored), hidden])


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._attempts: dict[str, str] = {}
        self._written: set[tuple[str, str]] = set()
        self._layouts: dict[str, Layout] | None = None

    # -- declared tables ------------------------------------------------------
    @property
    def layouts(self) -> dict[str, Layout]:
        """The declared tables; as many as the programs' definitions ask for."""
        if self._layouts is None:
            rows = self._raw(LAYOUTS)
            last = {} if rows is None else {r.table_name: r for r in sorted(rows.collect(), key=lambda r: r.version)}
            self._layouts = {
                name: Layout(tuple(tuple(c) for c in r.columns), tuple(r.latest_by)) for name, r in last.items()
            }
        return self._layouts

    def declare(self, wanted: dict[str, Layout]) -> dict[str, list[str] | None]:
        """Create the tables that do not exist, and add the columns that
        existing ones lack.  Nothing is dropped or retyped: columns that a
        wanted layout no longer has stay.

        Returns the columns added to each table, None for a new one.  Raises
        ValueError, before anything changes, if an existing table lacks a base
        column or holds a column with another type."""
        gained: dict[str, list[str] | None] = {}
        changed: dict[str, Layout] = {}
        problems = []
        for name, layout in wanted.items():
            old = self.layouts.get(name)
            if old is None:
                gained[name], changed[name] = None, layout
                continue
            types = dict(old.stored)
            new = [c for c in layout.columns if c[0] not in types]
            problems += [f"{name} lacks base column {c[0]}" for c in new if c[2]]
            problems += [f"{name}.{c} is {types[c]}, not {kind}" for c, kind in layout.stored if types.get(c, kind) != kind]
            gained[name] = [c[0] for c in new]
            if new:
                # In the order of the wanted layout; columns it no longer has come last.
                kept = [c for c in old.columns if c[0] not in layout.names]
                changed[name] = Layout((*layout.columns, *kept), layout.latest_by)
        if problems:
            raise ValueError("; ".join(problems))
        if changed:
            rows = [(name, list(lay.columns), list(lay.latest_by), time.time()) for name, lay in changed.items()]
            self.spark.createDataFrame(rows, LAYOUTS_SCHEMA).coalesce(1).write.mode("append").parquet(self.path(LAYOUTS))
            self._layouts = self.layouts | changed
        return gained

    def begin(self, batch_id: str) -> None:
        """Start a new attempt at a batch; nothing of earlier ones counts."""
        self._attempts[batch_id] = f"{batch_id}@{uuid.uuid4().hex[:12]}"

    def _attempt(self, batch_id: str) -> str:
        if batch_id not in self._attempts:
            self.begin(batch_id)
        return self._attempts[batch_id]

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _raw(self, name: str) -> DataFrame | None:
        layout = self.layouts.get(name) if name != LAYOUTS else None
        reader = self.spark.read
        reader = reader.schema(layout.schema) if layout else reader.option("mergeSchema", "true")
        try:
            return reader.parquet(self.path(name))
        except AnalysisException as error:
            if (error.getCondition() or "").split(".")[0] not in NOT_WRITTEN:
                raise
            return self.spark.createDataFrame([], layout.schema) if layout else None

    def committed_batches(self) -> DataFrame | None:
        return self._raw(COMMITS)

    def read(self, name: str, exclude_batch: str | None = None) -> DataFrame | None:
        """Committed rows of a table (None when the table is neither declared
        nor written).

        ``exclude_batch`` leaves out one batch's own rows: a replayed batch
        must claim against everything except itself, or it would find its
        earlier attempt and claim nothing."""
        rows = self.read_with_batch(name, exclude_batch)
        if rows is None:
            return None
        layout = self.layouts.get(name)
        if layout is None or not layout.latest_by:
            return rows.drop("batch")
        key, *others = layout.names
        last = rows.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(*layout.latest_by)).alias("r"))
        return last.select(key, "r.*")

    def read_with_batch(self, name: str, exclude_batch: str | None = None) -> DataFrame | None:
        """Committed rows as they were written, with the ``batch`` of each."""
        rows = self._raw(name)
        commits = self.committed_batches()
        if rows is None:
            return None
        if commits is None:
            return rows.where(F.lit(False)).withColumnRenamed(BATCH_COL, "batch").drop(ORIGIN_COL) if name in self.layouts else None
        # The commit log holds one small row per batch; it is broadcast.
        ok = self._last_attempts(commits)
        if exclude_batch is not None:
            ok = ok.where(F.col("batch") != F.lit(exclude_batch))
        own = F.regexp_replace(BATCH_COL, "@[^@]*$", "")
        origin = F.coalesce(ORIGIN_COL, own) if ORIGIN_COL in rows.columns else own
        return rows.withColumn("batch", origin).join(F.broadcast(ok), [BATCH_COL, "batch"]).drop(BATCH_COL, ORIGIN_COL)

    @staticmethod
    def _last_attempts(commits: DataFrame) -> DataFrame:
        return commits.groupBy("batch").agg(F.max_by(BATCH_COL, "committed_epoch").alias(BATCH_COL))

    def read_or_empty(self, name: str, schema: str, exclude_batch: str | None = None) -> DataFrame:
        found = self.read(name, exclude_batch)
        return found if found is not None else self.spark.createDataFrame([], schema)

    def write(self, batch_id: str, frames: dict) -> None:
        """Write every frame under ``batch_id`` and then commit the batch."""
        self.begin(batch_id)
        self.write_tables(batch_id, frames)
        self.commit(batch_id)

    def read_batch(self, name: str, batch_id: str) -> DataFrame | None:
        """Rows that the current attempt at a batch wrote to a table."""
        rows = self._raw(name)
        if rows is None:
            return None
        return rows.where(F.col(BATCH_COL) == F.lit(self._attempt(batch_id))).drop(BATCH_COL, ORIGIN_COL)

    def write_tables(self, batch_id: str, frames: dict) -> None:
        """Write every frame under ``batch_id`` without committing.

        The tables of one batch are independent, so their write jobs are
        submitted concurrently (Spark schedules jobs of several threads on
        one context); any failure fails the batch before its commit."""

        def write_one(item) -> None:
            name, df = item
            layout = self.layouts.get(name)
            if layout is not None:
                given = set(df.columns)
                df = df.select(*(
                    (F.col(c) if c in given else F.lit(None)).cast(kind).alias(c) for c, kind in layout.stored
                ))
            self._write_attempt(name, df, self._attempt(batch_id))

        parallel(write_one, list(frames.items()))

    def _write_attempt(self, name: str, rows: DataFrame, attempt: str) -> None:
        self._written.add((name, attempt))
        (
            rows.withColumn(BATCH_COL, F.lit(attempt))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COL)
            .parquet(self.path(name))
        )

    def commit(self, batch_id: str) -> None:
        self._append_commits([(batch_id, self._attempt(batch_id), time.time())])

    def _append_commits(self, rows: list[tuple[str, str, float]]) -> None:
        """One file, so that all of the rows appear together."""
        self.spark.createDataFrame(rows, COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(self.path(COMMITS))

    # -- compaction -------------------------------------------------------------
    def _folder(self, name: str, attempt: str):
        """File system and path of an attempt's files of one table."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(os.path.join(self.path(name), f"{BATCH_COL}={attempt}"))
        return path.getFileSystem(conf), path

    def _size(self, name: str, attempt: str) -> tuple[int, int]:
        """Files and bytes that an attempt holds of one table."""
        files, path = self._folder(name, attempt)
        if not files.exists(path):
            return 0, 0
        summary = files.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def _attempts_in_use(self) -> dict[str, list[str]]:
        """The batches that each committed attempt stands for."""
        found: dict[str, list[str]] = {}
        commits = self.committed_batches()
        for row in [] if commits is None else self._last_attempts(commits).collect():
            found.setdefault(row[BATCH_COL], []).append(row["batch"])
        return found

    def data_files(self, names: list[str]) -> dict[str, int]:
        """Files that a reader of each whole table opens."""
        attempts = list(self._attempts_in_use())
        return {name: sum(self._size(name, attempt)[0] for attempt in attempts) for name in names}

    def _tables(self) -> list[str]:
        """All tables that batches have written."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [status.getPath().getName() for status in files.listStatus(path) if status.isDirectory()]
        return sorted(name for name in found if name not in (COMMITS, LAYOUTS))

    def compact(self, large: int = LARGE_BATCH_BYTES) -> None:
        """Merge the files of all batches of less than ``large`` bytes.

        Rows, columns and the batch of each row stay as they are; files cover
        ranges of slots where a table has them.  No other batch may be
        committed meanwhile; readers may go on."""
        used = self._attempts_in_use()
        if len(used) < 2:
            return
        names = self._tables()
        sizes = {attempt: {name: self._size(name, attempt) for name in names} for attempt in used}
        merged = [a for a in used if sum(size for _, size in sizes[a].values()) < large]
        if len(merged) < 2:
            return
        attempt = f"compact@{uuid.uuid4().hex[:12]}"
        batches = self.spark.createDataFrame([(b,) for a in merged for b in used[a]], "batch string")

        def merge(name: str) -> None:
            files, size = (sum(sizes[a][name][k] for a in merged) for k in (0, 1))
            if not files:
                return
            rows = self.read_with_batch(name).join(F.broadcast(batches), "batch", "left_semi").withColumnRenamed("batch", ORIGIN_COL)
            count = min(files, -(-size // FILE_BYTES))
            dealt = rows.repartitionByRange(count, "slot").sortWithinPartitions("slot") if "slot" in rows.columns else rows.repartition(count)
            self._write_attempt(name, dealt, attempt)

        parallel(merge, names)
        now = time.time()
        self._append_commits([(batch, attempt, now) for a in merged for batch in used[a]])

    def remove_replaced(self) -> None:
        """Delete the files that this object wrote and that no new reader
        needs: those of replaced or failed attempts.  Call it when no batch is
        being written and no reader is left that began before."""
        used = self._attempts_in_use()
        for name, attempt in [w for w in self._written if w[1] not in used]:
            files, path = self._folder(name, attempt)
            files.delete(path, True)
            self._written.discard((name, attempt))
