"""Bronze layer: timestamped raw snapshots of each source dataset, as JSON Lines, with a manifest.

Layout under the lake root:

    bronze/<source>/<dataset>/extracted_at=<yyyyMMdd_HHmmss>/part-*.json.gz   one snapshot
    bronze/_manifest/<source>/<dataset>/<yyyyMMdd_HHmmss>.json             its manifest row

The manifest row is written after the snapshot, so its presence marks the snapshot complete. Landing a
snapshot whose manifest row exists is skipped, which makes re-runs no-ops and lets a stopped run resume with
only the missing datasets. Earlier snapshots are never touched.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from campus_lake.functions.dates import SNAPSHOT_ID_FORMAT, snapshot_id, snapshot_time
from campus_lake.operators.relational import unnest_records
from campus_lake.sources.encode import JSON_OPTIONS, encode_frame
from campus_lake.sources.lake import Lake, list_small_files, read_small_file, write_small_file

MANIFEST_DDL = "source STRING, dataset STRING, snapshot_id STRING, row_count BIGINT, extracted_at STRING"
PARTITION = "extracted_at"
RENAMED_FIELD = "source_extracted_at"
# Records repeat their field names, so they take a tenth of the room compressed. A compressed file is read by one task,
# which is why files are kept short.
FILE_OPTIONS = JSON_OPTIONS | {"compression": "gzip", "maxRecordsPerFile": "1000000"}


def snapshot_name(ts: datetime) -> str:
    return ts.strftime("%Y%m%d_%H%M%S")


def snapshot_named(name: str) -> datetime:
    """The time in a snapshot's name."""
    return datetime.strptime(name, "%Y%m%d_%H%M%S")


class Bronze:
    def __init__(self, lake: Lake):
        self.lake = lake
        self.spark: SparkSession = lake.spark

    def dataset_path(self, source: str, dataset: str) -> str:
        return f"{self.lake.root}/bronze/{source}/{dataset}"

    def snapshot_path(self, source: str, dataset: str, snapshot_id: str) -> str:
        return f"{self.dataset_path(source, dataset)}/{PARTITION}={snapshot_id}"

    def manifest_path(self, source: str, dataset: str, snapshot_id: str) -> str:
        return f"{self.manifest_folder(source, dataset)}/{snapshot_id}.json"

    def manifest_folder(self, source: str, dataset: str) -> str:
        return f"{self.lake.root}/bronze/_manifest/{source}/{dataset}"

    def manifest_row(self, source: str, dataset: str, snapshot_id: str) -> DataFrame | None:
        """The snapshot's manifest row (a one-row DataFrame), or None while the snapshot is incomplete."""
        text = read_small_file(self.spark, self.manifest_path(source, dataset, snapshot_id))
        if text is None:
            return None
        r = json.loads(text)
        row = (r["source"], r["dataset"], r["snapshot_id"], r["row_count"], r["extracted_at"])
        return self.spark.createDataFrame([row], MANIFEST_DDL)

    def land(self, records: DataFrame, source: str, dataset: str, extracted_at: datetime) -> DataFrame:
        """Write one snapshot unless it is already complete; returns its manifest row.

        `records` must not carry the snapshot time; a record field named `extracted_at` is renamed
        `source_extracted_at` so that the partition column never hides it.
        """
        sid = snapshot_name(extracted_at)
        done = self.manifest_row(source, dataset, sid)
        if done is not None:
            return done
        if PARTITION in records.columns:
            records = records.withColumnRenamed(PARTITION, RENAMED_FIELD)
        obs = Observation(f"landed_{source}_{dataset}_{sid}")
        (
            encode_frame(records)
            .observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.mode("overwrite")
            .options(**FILE_OPTIONS)
            .json(self.snapshot_path(source, dataset, sid))
        )
        self._write_manifest(source, dataset, extracted_at, int(obs.get["rows"]))
        return self.manifest_row(source, dataset, sid)

    def land_runs(self, raw: DataFrame, source: str, dataset: str) -> None:
        """Land every extraction run of a table that is not landed yet, all in one write.

        `raw` holds the rows of all runs with their `extracted_at`; one row per run is counted on the driver.
        """
        done = set(self.landed(source, dataset))
        counts = raw.where(F.col(PARTITION).isNotNull()).groupBy(PARTITION).count().orderBy(PARTITION).collect()
        missing = [r for r in counts if snapshot_name(r[PARTITION]) not in done]
        if not missing:
            return
        rows = raw.where(F.col(PARTITION).isin([r[PARTITION] for r in missing]))
        (
            encode_frame(rows.withColumn(PARTITION, snapshot_id(PARTITION)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION)
            .options(**FILE_OPTIONS)
            .json(self.dataset_path(source, dataset))
        )
        for r in missing:
            self._write_manifest(source, dataset, r[PARTITION], r["count"])

    def _write_manifest(self, source: str, dataset: str, extracted_at: datetime, rows: int) -> None:
        sid = snapshot_name(extracted_at)
        record = {
            "source": source,
            "dataset": dataset,
            "snapshot_id": sid,
            "row_count": rows,
            "extracted_at": extracted_at.isoformat(),
        }
        write_small_file(self.spark, self.manifest_path(source, dataset, sid), json.dumps(record))

    def landed(self, source: str, dataset: str) -> list[str]:
        """Ids of a dataset's complete snapshots, oldest first."""
        files = list_small_files(self.spark, self.manifest_folder(source, dataset), ".json")
        return sorted(f.rsplit("/", 1)[-1].removesuffix(".json") for f in files)

    def read_snapshots(
        self, source: str, dataset: str, schema: StructType, snapshot_ids: list[str] | None = None
    ) -> DataFrame:
        """Complete snapshots of a dataset (all, or those named) with its declared record schema plus `extracted_at`.

        Snapshots without a manifest row are not read, and a damaged record fails the read. Without any snapshot the
        result is an empty table.
        """
        landed = self.landed(source, dataset)
        ids = landed if snapshot_ids is None else [i for i in landed if i in set(snapshot_ids)]
        fields = [f for f in schema.fields if f.name != PARTITION]
        if not ids:
            return self.spark.createDataFrame([], StructType(fields).add(PARTITION, "timestamp_ntz"))
        reader = self.spark.read.schema(StructType(fields).add(PARTITION, "string")).option("mode", "FAILFAST")
        df = reader.option("basePath", self.dataset_path(source, dataset)).json(
            [self.snapshot_path(source, dataset, i) for i in ids]
        )
        return df.withColumn(PARTITION, F.to_timestamp(F.col(PARTITION), SNAPSHOT_ID_FORMAT).cast("timestamp_ntz"))

    def read_snapshot(self, source: str, dataset: str, snapshot_id: str, schema: StructType) -> DataFrame:
        """The records of one snapshot, without its time."""
        return self.read_snapshots(source, dataset, schema, [snapshot_id]).drop(PARTITION)

    def source_totals(self) -> DataFrame:
        """Complete snapshots and landed rows of each source."""
        return self.manifest().groupBy("source").agg(
            F.count(F.lit(1)).alias("snapshots"), F.sum("row_count").alias("row_count")
        )

    def manifest(self) -> DataFrame:
        """Every complete snapshot's manifest row."""
        return self.spark.read.schema(StructType.fromDDL(MANIFEST_DDL)).json(
            f"{self.lake.root}/bronze/_manifest/*/*/*.json"
        )


def read_envelopes(spark: SparkSession, path: str, record: StructType, records_at: str = "records") -> DataFrame:
    """Records of one-file JSON envelopes: one (possibly indented) JSON object per file, holding the snapshot's
    `extracted_at` (`yyyyMMdd_HHmmss`) and its records as a list at the dotted path `records_at`
    (`records` for tables and collections, `data.<list name>` for REST responses).

    Each file is parsed whole by one task, since an indented JSON object cannot be split; this reads snapshots
    kept in that older layout. New snapshots are written as JSON Lines by `Bronze.land`.
    """
    node: StructType | ArrayType = ArrayType(record)
    for name in reversed(records_at.split(".")):
        node = StructType().add(name, node)
    schema = node.add(PARTITION, "string")
    envelopes = spark.read.schema(schema).option("multiLine", True).json(path)
    flat = envelopes.select(snapshot_time(PARTITION).alias(PARTITION), F.col(records_at).alias("__records"))
    return unnest_records(flat, "__records", keep=[PARTITION])
