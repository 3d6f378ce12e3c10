"""Merging new raw rows into keyed state: the newest version of each record wins, whatever the arrival order.

The merge rule is the snapshot rule of the silver layer (newest run first, then highest id), so a
snapshot that arrives after a newer one never overwrites newer rows, and merging the same rows twice is a
no-op. The state of a raw table is the lake table `state/<table>`: one row per record id, the input every silver
rule starts from. Upserts and streams share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from campus_lake.operators.dedupe import dedupe, snapshot_order
from campus_lake.schemas import identity_column, raw_schema
from campus_lake.sources.lake import Lake

STATE = "state"


def newest_versions(rows: DataFrame, id_col: str) -> DataFrame:
    """One row per id: its newest landed version (identical copies collapse)."""
    return dedupe(rows, [id_col], snapshot_order(id_col))


def merge_rows(lake: Lake, table: str, rows: DataFrame) -> None:
    """Merge rows of a raw table into its state."""
    lake.write_table(newest_versions(merged_rows(lake, table).unionByName(rows), identity_column(table)), STATE, table)


def merged_rows(lake: Lake, table: str) -> DataFrame:
    """The newest version of every record merged so far; empty before the first merge."""
    return lake.read_or_empty(STATE, table, raw_schema(table))
