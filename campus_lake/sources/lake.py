"""The lake: bronze snapshots, silver tables and gold marts under one root URI (any Hadoop file system).

Every run writes its tables with Spark's own writer to new folders, and readers take the last one that Spark marked as
complete. So a failed write leaves the table as it was, and a DataFrame read earlier keeps its files. The row count is
taken from the write itself with an `Observation`, so no second pass over the data is needed. A table that is written is
also the point where lineage is cut: readers start from the files, not from the plan that produced them.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campus_lake.functions.dates import stamp

PROCESSED_AT = {"silver": "silver_processed_at", "gold": "gold_processed_at", "report": "report_processed_at"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a commit or manifest record) through the file system API, without a Spark
    job. It is written under a temporary name and renamed, so a reader never sees half a record. Records are
    written once: an existing one is never replaced, and only the temporary file made here is ever removed.
    """
    jvm, final, fs = _fs(spark, path)
    if fs.exists(final):
        raise FileExistsError(path)
    # A name of this write's own: a temporary file left by a stopped run is never touched.
    tmp = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{final.getName()}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(tmp, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(tmp, final):
        fs.delete(tmp, False)
        raise FileExistsError(path)


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Text of a small file, or None when it does not exist."""
    jvm, p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_small_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Paths of the files in `folder` ending with `suffix` (none when the folder does not exist)."""
    jvm, p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [st.getPath().toString() for st in fs.listStatus(p) if st.getPath().getName().endswith(suffix)]


def file_exists(spark: SparkSession, path: str) -> bool:
    _, p, fs = _fs(spark, path)
    return fs.exists(p)


def make_folder(spark: SparkSession, path: str) -> None:
    _, p, fs = _fs(spark, path)
    fs.mkdirs(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run."""
    _, p, fs = _fs(spark, path)
    fs.delete(p, True)


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the names, sizes and times of the files under some paths: it changes when the data do."""
    found = []
    for path in paths:
        _, p, fs = _fs(spark, path)
        if fs.exists(p):
            files = fs.listFiles(p, True)
            while files.hasNext():
                f = files.next()
                found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def run_concurrently(tasks: list[Callable[[], object]], workers: int = 4) -> list:
    """Run independent Spark actions from up to `workers` threads; results in task order.

    Every task is awaited, then the first failure is raised, so no failure goes unreported.
    """
    if workers <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        wait(futures)
    for f in futures:
        if f.exception() is not None:
            raise f.exception()
    return [f.result() for f in futures]


def run_time() -> datetime:
    """One processing time per run, to the second (naive UTC, as stored in TIMESTAMP_NTZ)."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster this setting names storage every executor can reach, and it must be set. Only a local
    session without it gets a fresh local folder, registered as its checkpoint directory.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder shared by every executor")
        d = tempfile.mkdtemp(prefix="campus-lake-")
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def default_lake_root(spark: SparkSession, raw_root: str) -> str:
    """A lake folder under the shared root, one per raw root so that lakes of different inputs never mix."""
    tag = hashlib.sha1(os.path.abspath(raw_root).encode() if "://" not in raw_root else raw_root.encode())
    return f"{shared_root(spark)}/campus_lake/{tag.hexdigest()[:12]}"


class Lake:
    """Parquet tables under `root`, one folder per run that wrote them: <root>/<layer>/<name>/<time of writing>/.

    One job at a time writes a table. Old runs stay until the store's own rules expire them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def runs(self, layer: str, name: str) -> list[str]:
        """Folders of the complete runs of a table, oldest first."""
        _, p, fs = _fs(self.spark, self.path(layer, name))
        folders = sorted(f.getPath().toString() for f in fs.listStatus(p)) if fs.exists(p) else []
        return [f for f in folders if file_exists(self.spark, f"{f}/_SUCCESS")]

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.runs(layer, name))

    def inputs_of(self, layer: str, name: str) -> str | None:
        """What the last run of a table was built from, if it said so."""
        runs = self.runs(layer, name)
        return read_small_file(self.spark, f"{runs[-1]}/_inputs") if runs else None

    def write_table(self, df: DataFrame, layer: str, name: str, at: datetime | None = None, inputs: str | None = None) -> int:
        """Write `df` as a table's new run, stamped with the processing time; returns the rows written. Any failure
        propagates and leaves the table as it was. `inputs` is kept beside the run, for `inputs_of`."""
        col = PROCESSED_AT.get(layer)
        if col is not None and at is not None:
            df = stamp(df, col, at)
        folder = f"{self.path(layer, name)}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
        obs = Observation(f"rows_{layer}_{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(folder)
        if inputs is not None:
            write_small_file(self.spark, f"{folder}/_inputs", inputs)
        return int(obs.get["rows"])

    def write_tables(
        self,
        tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
        layer: str,
        at: datetime | None = None,
        workers: int = 4,
        inputs: str | None = None,
    ) -> list[tuple[str, int]]:
        """Build and write independent tables, up to `workers` Spark jobs at a time; (name, rows) in order.

        Each table (a DataFrame, or a function building one) is written from its own thread, so the jobs of
        small tables share the executors instead of queueing behind each other; on a busy cluster they
        simply queue. Every write is awaited, then the first failure is raised: a run never reports success
        for a table it could not write.
        """
        names = list(tables)

        def one(name: str) -> Callable[[], int]:
            t = tables[name]
            return lambda: self.write_table(t if isinstance(t, DataFrame) else t(), layer, name, at, inputs=inputs)

        return list(zip(names, run_concurrently([one(n) for n in names], workers)))

    def read_table(self, layer: str, name: str, drop_stamp: bool = True) -> DataFrame:
        """Scan the last complete run of a table; raises when there is none."""
        runs = self.runs(layer, name)
        if not runs:
            raise FileNotFoundError(self.path(layer, name))
        df = self.spark.read.parquet(runs[-1])
        col = PROCESSED_AT.get(layer)
        return df.drop(col) if drop_stamp and col in df.columns else df

    def read_or_empty(self, layer: str, name: str, schema: StructType) -> DataFrame:
        """Scan a table, or an empty table of `schema` when it is missing (a missing input is not an error)."""
        if self.exists(layer, name):
            return self.read_table(layer, name).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return self.spark.createDataFrame([], schema)
