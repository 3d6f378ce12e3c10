"""Change tracking across snapshots: change sets between two runs and slowly changing version history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campus_lake.operators.snapshots import SNAPSHOT


def _content(df: DataFrame, id_col: str) -> F.Column:
    return F.struct(*[F.col(c) for c in df.columns if c not in (id_col, SNAPSHOT)])


def snapshot_diff(df: DataFrame, old: datetime, new: datetime, id_col: str) -> DataFrame:
    """Identifiers inserted, deleted or updated between two snapshots; unchanged ones are absent.

    Content is compared null-safely over every column but the snapshot time; rows equal in id and
    snapshot are copies, so both versions of an id meet in one shuffle.
    """

    def content_at(run: datetime) -> F.Column:
        return F.first(F.when(F.col(SNAPSHOT) == F.lit(run).cast("timestamp_ntz"), _content(df, id_col)), True)

    both = df.where(F.col(SNAPSHOT).isin(old, new)).groupBy(id_col).agg(
        content_at(old).alias("__old"), content_at(new).alias("__new")
    )
    change = (
        F.when(F.col("__old").isNull(), F.lit("inserted"))
        .when(F.col("__new").isNull(), F.lit("deleted"))
        .when(~F.col("__old").eqNullSafe(F.col("__new")), F.lit("updated"))
    )
    return both.select(F.col(id_col).cast("string").alias("record_id"), change.alias("change")).where("change IS NOT NULL")


def version_history(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Slowly changing history: one row per version of each id with its validity interval over the runs.

    Consecutive runs holding equal content form one version; a run without the id ends it. `valid_to` is
    the run after the version's last run (NULL when that is the newest run). Rows are dealt out by id once: copies
    (equal id and run) are dropped and versions told apart within it, and no id has more rows than there are runs.
    """
    runs = df.select(SNAPSHOT).distinct()
    run_index = runs.select(
        F.col(SNAPSHOT).alias("__run"),
        F.row_number().over(Window.orderBy(SNAPSHOT)).alias("__idx"),
    )
    rows = df.repartition(id_col).dropDuplicates([id_col, SNAPSHOT])
    indexed = rows.join(F.broadcast(run_index), rows[SNAPSHOT] == run_index["__run"], "inner")
    by_id = Window.partitionBy(id_col).orderBy("__idx")
    content = _content(df, id_col)
    starts = indexed.select(
        "*",
        content.alias("__content"),
        F.lag("__idx").over(by_id).alias("__prev_idx"),
        F.lag(content).over(by_id).alias("__prev_content"),
    ).withColumn(
        "__start",
        F.when(
            F.col("__prev_idx").isNull()
            | (F.col("__prev_idx") != F.col("__idx") - 1)
            | ~F.col("__prev_content").eqNullSafe(F.col("__content")),
            F.lit(1),
        ).otherwise(F.lit(0)),
    )
    versioned = starts.withColumn("__version", F.sum("__start").over(by_id))
    keep = [c for c in df.columns if c != SNAPSHOT]
    grouped = versioned.groupBy(id_col, "__version").agg(
        F.min_by(F.struct(*[F.col(c) for c in keep if c != id_col]), F.col("__idx")).alias("__v"),
        F.min("__run").alias("valid_from"),
        F.max("__idx").alias("__last"),
    )
    following = run_index.select(F.col("__idx").alias("__after"), F.col("__run").alias("valid_to"))
    closed = grouped.join(F.broadcast(following), F.col("__after") == F.col("__last") + 1, "left")
    return closed.select(
        id_col,
        *[F.col(f"__v.{c}").alias(c) for c in keep if c != id_col],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("est_courant"),
    )
