"""Readers for the exported hits, the routing rules and the two stores.

Every table is read with its declared schema.  Tables live as
``<root>/<name>.parquet``; the root is always an argument.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.schemas import TABLE_SCHEMAS

HIT_COLUMNS = ["hit_id", "index_name", "ts_text", "host", "url_path", "file_name",
               "country_name", "fetched_at"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One named table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def flatten_hits(hits: DataFrame, kind: str) -> DataFrame:
    """Raw web or FTP hits as one typed hit table; nothing parsed or cleaned.

    ``file_name`` is null for web hits; ``country_name`` is the nested geo
    name, null when ``geo`` is null.
    """
    if kind not in ("web", "ftp"):
        raise ValueError(f"kind must be 'web' or 'ftp', not {kind!r}")
    file_name = F.col("file_name") if kind == "ftp" else F.lit(None).cast("string")
    return hits.select(
        "hit_id", "index_name", "ts_text", "host", "url_path",
        file_name.alias("file_name"),
        F.col("geo.country_name").alias("country_name"),
        "fetched_at",
    )


def read_hits(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Exported web (``kind='web'``) or FTP (``kind='ftp'``) hits, flattened."""
    name = "web_hits" if kind == "web" else "ftp_hits"
    if kind not in ("web", "ftp"):
        raise ValueError(f"kind must be 'web' or 'ftp', not {kind!r}")
    return flatten_hits(read_table(spark, root, name), kind)


@dataclass(frozen=True)
class Star:
    """The five tables of the relational request store."""

    resources: DataFrame
    endpoints: DataFrame
    countries: DataFrame
    requests: DataFrame
    parameters: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "star_resources": self.resources,
            "star_endpoints": self.endpoints,
            "star_countries": self.countries,
            "star_requests": self.requests,
            "star_parameters": self.parameters,
        }


def read_star(spark: SparkSession, root: str) -> Star:
    """The request store's tables with declared types (keys long, dates, timestamps)."""
    return Star(
        resources=read_table(spark, root, "star_resources"),
        endpoints=read_table(spark, root, "star_endpoints"),
        countries=read_table(spark, root, "star_countries"),
        requests=read_table(spark, root, "star_requests"),
        parameters=read_table(spark, root, "star_parameters"),
    )


def star_row_counts(star: Star) -> DataFrame:
    """One row per store table with its row count."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for name, df in star.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_star_jdbc(spark: SparkSession, url: str, properties: dict, partitions: int = 64,
                   table_names: dict | None = None) -> Star:
    """The request store read from a relational database over JDBC.

    The fact tables (requests, parameters) are read in ``partitions`` parallel
    id ranges, bounded by one small ``min/max(id)`` query each; dimensions are
    read whole.  Columns are cast to the declared types.  ``table_names``
    maps ``resources``, ``endpoints``, ``countries``, ``requests`` and
    ``parameters`` to the database's table names (same names by default).
    """
    names = {n: n for n in ("resources", "endpoints", "countries", "requests", "parameters")}
    names.update(table_names or {})
    schemas = {"resources": "star_resources", "endpoints": "star_endpoints", "countries": "star_countries",
               "requests": "star_requests", "parameters": "star_parameters"}

    def typed(df: DataFrame, key: str) -> DataFrame:
        schema = TABLE_SCHEMAS[schemas[key]]
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def read(key: str, by_range: bool) -> DataFrame:
        table = names[key]
        if not by_range:
            return typed(spark.read.jdbc(url, table, properties=properties), key)
        bounds = spark.read.jdbc(url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {table}) b",
                                 properties=properties).first()
        if bounds is None or bounds["lo"] is None:
            return typed(spark.read.jdbc(url, table, properties=properties), key)
        return typed(spark.read.jdbc(url, table, column="id", lowerBound=int(bounds["lo"]),
                                     upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                                     properties=properties), key)

    return Star(resources=read("resources", False), endpoints=read("endpoints", False),
                countries=read("countries", False), requests=read("requests", True),
                parameters=read("parameters", True))
