"""Identity resolution: student records linked by shared ids and registration numbers across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_lake.operators.graph import linked_components
from campus_lake.sources.lake import shared_root


def identity_clusters(raw_students: DataFrame) -> DataFrame:
    """One row per student id: its identity cluster (smallest id of the connected component of ids and
    registration numbers), the cluster's id count and its sorted registration numbers.

    A cluster's registration-number list is carried in full on each of its rows, so its size is that of
    the component (a handful of numbers for a re-issued or corrected registration).
    """
    shared_root(raw_students.sparkSession)  # makes sure a checkpoint directory is set
    pairs = raw_students.where(F.col("id").isNotNull()).select("id", "matricule").distinct().checkpoint()
    first = pairs.where(F.col("matricule").isNotNull()).groupBy("matricule").agg(F.min("id").alias("b"))
    # Records with one registration number are linked to the smallest id among them; the others stand alone.
    links = pairs.join(first, "matricule", "left").select(F.col("id").alias("a"), F.coalesce("b", "id").alias("b"))
    labels = linked_components(links)
    ids = labels.groupBy("component").agg(F.count(F.lit(1)).alias("nb_ids"))
    mats = (
        pairs.where(F.col("matricule").isNotNull())
        .join(labels, pairs["id"] == labels["node"])
        .select("component", "matricule")
        .distinct()
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("nb_matricules"), F.array_sort(F.collect_list("matricule")).alias("matricules"))
    )
    return (
        labels.join(ids, "component")
        .join(mats, "component", "left")
        .select(
            F.col("node").alias("id"),
            F.col("component").alias("cluster_id"),
            "nb_ids",
            F.coalesce(F.col("nb_matricules"), F.lit(0)).cast("bigint").alias("nb_matricules"),
            F.coalesce(F.col("matricules"), F.array().cast("array<string>")).alias("matricules"),
        )
    )
