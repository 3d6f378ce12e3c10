"""Live source readers: relational tables over JDBC, document collections from JSON exports, REST endpoints.

Each reader returns the records a source holds now, as a DataFrame; landing them as a bronze snapshot is
the same whichever reader produced them (`Bronze.land`). Reading happens on executors: a JDBC table in
parallel range queries, an export in file splits, and REST requests one per input partition.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from urllib.parse import urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import ArrayType, StructType

# --- relational tables -------------------------------------------------------------------------------------


def jdbc_options(
    url: str,
    table: str,
    split_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
    fetch_size: int = 10_000,
    properties: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Reader options for a full table extract, range-partitioned on `split_column` when bounds are given.

    Spark opens the first and last ranges at their ends, so rows outside the bounds are still read.
    """
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size), **dict(properties or {})}
    if split_column is not None and bounds is not None and partitions > 1 and bounds[0] < bounds[1]:
        opts.update(
            partitionColumn=split_column,
            lowerBound=str(bounds[0]),
            upperBound=str(bounds[1]),
            numPartitions=str(partitions),
        )
    return opts


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str | None = None,
    partitions: int = 1,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Every row and column of a relational table, read in `partitions` parallel range queries.

    The bounds of the numeric `split_column` come from one MIN/MAX query that the database answers itself;
    without a split column the table is read by a single query.
    """
    bounds = None
    if split_column is not None and partitions > 1:
        base = {"url": url, **dict(properties or {})}
        query = f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}"
        row = spark.read.format("jdbc").options(**base).option("query", query).load().first()
        if row is not None and row["lo"] is not None:
            bounds = (int(row["lo"]), int(row["hi"]))
    opts = jdbc_options(url, table, split_column, bounds, partitions, properties=properties)
    return spark.read.format("jdbc").options(**opts).load()


# --- document collections ----------------------------------------------------------------------------------


def scan_documents(spark: SparkSession, path: str, schema: StructType, mode: str = "FAILFAST") -> DataFrame:
    """A document collection exported as JSON Lines (one document per line), read with its nested schema.

    Fields a document lacks read as NULL, so documents of uneven shape share one table. Lines split, so a
    large export is read in parallel. `FAILFAST` makes a malformed document fail the read rather than
    become a row of NULLs.
    """
    return spark.read.schema(schema).option("mode", mode).json(path)


# --- REST endpoints ----------------------------------------------------------------------------------------

REST_RESPONSE_DDL = "request STRING, url STRING, http_status INT, body STRING"


def rest_url(base_url: str, path: str, params: Mapping[str, object] | None = None) -> str:
    """The GET URL of one request; booleans are written `true`/`false`, as query strings expect."""
    q = urlencode({k: (str(v).lower() if isinstance(v, bool) else v) for k, v in (params or {}).items()})
    return f"{base_url.rstrip('/')}{path}" + (f"?{q}" if q else "")


class _RestPartition(InputPartition):
    def __init__(self, request: str, url: str):
        super().__init__(request)
        self.request = request
        self.url = url


class _RestReader(DataSourceReader):
    def __init__(self, requests: list[list[str]], timeout: float):
        self.requests = requests
        self.timeout = timeout

    def partitions(self):
        return [_RestPartition(name, url) for name, url in self.requests]

    def read(self, partition):
        from urllib.request import urlopen

        # An HTTP error status raises here and fails the read: no request is silently left out.
        with urlopen(partition.url, timeout=self.timeout) as resp:
            status = getattr(resp, "status", None)
            body = resp.read().decode("utf-8")
        yield (partition.request, partition.url, status, body)


class RestSource(DataSource):
    """Spark data source issuing one GET per request, each in its own input partition on an executor.

    Options: `requests`, a JSON list of `[name, url]` pairs; `timeout` in seconds (default 30). One row per
    response: request name, URL, HTTP status and body text. Filters are not pushed to the endpoint; request
    parameters are given explicitly in each URL.
    """

    @classmethod
    def name(cls) -> str:
        return "campus_lake_rest"

    def schema(self) -> str:
        return REST_RESPONSE_DDL

    def reader(self, schema: StructType) -> DataSourceReader:
        return _RestReader(json.loads(self.options["requests"]), float(self.options.get("timeout", "30")))


def scan_rest(spark: SparkSession, requests: Sequence[tuple[str, str]], timeout: float = 30) -> DataFrame:
    """Responses of GET requests given as (name, url) pairs, fetched in parallel on executors."""
    spark.dataSource.register(RestSource)
    return (
        spark.read.format(RestSource.name())
        .option("requests", json.dumps([list(r) for r in requests]))
        .option("timeout", str(timeout))
        .load()
    )


def unnest_payload(responses: DataFrame, field: str, record: StructType) -> DataFrame:
    """One row per record of the list a response body holds under `field`, with the request name.

    The body is parsed with the declared record schema; a body without the list gives no rows.
    """
    payload = StructType().add(field, ArrayType(record))
    parsed = responses.select("request", F.from_json("body", payload).alias("__p"))
    return parsed.select("request", F.inline(F.col(f"__p.{field}")))
