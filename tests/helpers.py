"""Result comparison helpers: Spark rows and DuckDB rows as sorted plain tuples."""

import datetime as dt
import decimal
import glob
import os

import duckdb


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(normalize(v) for v in r) for r in out), key=repr)


def spark_rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)
