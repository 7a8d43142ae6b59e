"""The staging area: routed hits as JSON files under ``YYYY/MM/DD/<resource>/``.

Writing: one distributed JSON write partitioned by day and resource, at most
50,000 hits per file (``maxRecordsPerFile``), followed by a metadata-only
move of the written folders from Spark's ``key=value`` names to the
``YYYY/MM/DD/<resource>`` layout.  Files are JSON Lines, so later reads split.

Reading: a file may hold JSON Lines, one JSON array or a single object,
one-line or pretty-printed.  All files are read in line mode (which handles
JSON Lines and one-line arrays or objects); files that contain lines which
are not JSON objects are read again as whole documents (``multiLine``) and
replace their line-mode rows.  A file that parses in neither form
(truncated, say) yields no hits and is reported.  A mistyped field only
nulls that field of that hit.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from hitlens.operators.sizing import broadcast_if_small
from hitlens.schemas import STAGED_HIT
from hitlens.session import checkpoint

MAX_HITS_PER_FILE = 50_000
CORRUPT = "_corrupt_record"
STAGED_WITH_CORRUPT = StructType(STAGED_HIT.fields + [StructField(CORRUPT, StringType())])
# YYYY/MM/DD/<resource>/<name>.json with all-digit date folders.
TREE_GLOB = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]/*/*.json"
TREE_PATH = r"/(\d{4}/\d{2}/\d{2}/[^/]+)/[^/]+\.json$"

STAGED_COLUMNS = ["file_path", "source", "hit_id", "ts_text", "url_path", "country_name", "host",
                  "file_name", "fetched_at"]


# ------------------------------------------------------------------- hadoop


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """True when the Hadoop glob matches at least one path."""
    fs, hpath, _ = _fs(spark, pattern)
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0


def _children(fs, hpath):
    return [s.getPath() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


# ------------------------------------------------------------------ writing


def staged_documents(routed: DataFrame, folder_date) -> DataFrame:
    """Routed hits as staged documents plus the folder columns.

    The document keeps the log store's field names: ``_id``, ``_index`` and a
    ``_source`` with ``@timestamp``, ``url.path``, ``geo.country_name``,
    ``destination.address`` and ``file_name``.
    """
    d = F.to_date(F.lit(str(folder_date)))
    source = F.struct(
        F.col("ts_text").alias("@timestamp"),
        F.col("url_path").alias("url.path"),
        F.struct(F.col("country_name").alias("country_name")).alias("geo"),
        F.col("host").alias("destination.address"),
        F.col("file_name").alias("file_name"),
    )
    return routed.select(
        F.col("hit_id").alias("_id"),
        F.col("source").alias("_index"),
        "fetched_at",
        source.alias("_source"),
        F.date_format(d, "yyyy").alias("y"),
        F.date_format(d, "MM").alias("m"),
        F.date_format(d, "dd").alias("d"),
        F.col("resource").alias("r"),
    )


def write_staging(routed: DataFrame, root: str, folder_date, work_dir: str) -> list[str]:
    """Writes routed hits under ``root/YYYY/MM/DD/<resource>/``; returns the folders.

    ``work_dir`` is a fresh folder for Spark's partitioned write; its
    contents are moved into the tree and the emptied folder is removed.
    Existing files in the tree are never overwritten (new names only).

    Small partitions are merged by a shuffle first, for few files.  Where each
    holds a full file's hits on average, they are written as they are.  ``routed``
    is read twice, so it should be a stored result.
    """
    docs = staged_documents(routed, folder_date)
    hits, partitions = routed.select(F.spark_partition_id().alias("p")).groupBy("p").count().agg(F.sum("count"), F.count("*")).first()
    if (hits or 0) < partitions * MAX_HITS_PER_FILE or not partitions:
        docs = docs.hint("rebalance", "y", "m", "d", "r")
    (docs.write.mode("errorifexists")
     .partitionBy("y", "m", "d", "r")
     .option("maxRecordsPerFile", MAX_HITS_PER_FILE)
     .option("compression", "none")
     .json(work_dir))
    return _move_tree(routed.sparkSession, work_dir, root)


def _move_tree(spark: SparkSession, work_dir: str, root: str) -> list[str]:
    fs, src_root, jvm = _fs(spark, work_dir)
    Path = jvm.org.apache.hadoop.fs.Path
    moved = []
    for y in _children(fs, src_root):
        if "=" not in y.getName():
            continue
        for m in _children(fs, y):
            for d in _children(fs, m):
                for r in _children(fs, d):
                    parts = [unquote(p.getName().split("=", 1)[1]) for p in (y, m, d, r)]
                    target = Path(os.path.join(root, *parts))
                    _move_folder(fs, r, target, [f.getName() for f in _children(fs, r) if f.getName().endswith(".json")])
                    moved.append(target.toString())
    fs.delete(src_root, True)
    return moved


def _move_folder(fs, folder, target, names: list[str], whole: bool = True) -> None:
    """Moves files of a folder to another one: by a single rename if that is new and the ``whole`` folder moves."""
    if whole and not fs.exists(target):
        fs.mkdirs(target.getParent())
        moves = [(folder, target)]
    else:
        fs.mkdirs(target)
        moves = [(folder.suffix(f"/{name}"), target.suffix(f"/{name}")) for name in names]
    for source, goal in moves:
        if not fs.rename(source, goal):
            raise OSError(f"could not move {source.toString()} to {goal.toString()}")


def set_aside(spark: SparkSession, root: str, processed: str, loaded: DataFrame) -> int:
    """Moves the tree's files whose ``file_path`` is in ``loaded`` to ``processed``, keeping their relative paths.

    Folders whose files are all loaded move as one.  Returns the number of
    files moved.  It can be repeated at any time: files that an interrupted run left behind move then.
    """
    pattern = os.path.join(root, TREE_GLOB)
    if not glob_exists(spark, pattern):
        return 0
    files = spark.read.format("binaryFile").load(pattern).select("path", "_metadata.file_path")
    done = files.join(loaded.select("file_path", F.lit(True).alias("done")).distinct(), "file_path", "left")
    folders = done.groupBy(F.regexp_replace("path", "/[^/]+$", "").alias("folder")).agg(
        F.count_if(F.col("done").isNull()).alias("left"), F.sort_array(F.collect_list(F.when(F.col("done"), F.substring_index("path", "/", -1)))).alias("names"))
    count = 0
    for r in folders.filter(F.size("names") > 0).toLocalIterator():
        fs, folder, jvm = _fs(spark, r.folder)
        target = jvm.org.apache.hadoop.fs.Path(os.path.join(processed, *r.folder.split("/")[-4:]))
        _move_folder(fs, folder, target, r.names, whole=not r.left)
        count += len(r.names)
    return count


# ------------------------------------------------------------------ reading


def _flat(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_index").alias("source"),
        F.col("_id").alias("hit_id"),
        F.col("_source.`@timestamp`").alias("ts_text"),
        F.col("_source.`url.path`").alias("url_path"),
        F.col("_source.geo.country_name").alias("country_name"),
        F.col("_source.`destination.address`").alias("host"),
        F.col("_source.file_name").alias("file_name"),
        "fetched_at",
        F.col(CORRUPT).alias("_corrupt"),
        (F.col("_id").isNull() & F.col("_source").isNull() & F.col("fetched_at").isNull()
         & F.col(CORRUPT).isNotNull()).alias("_not_a_hit"),
    )


def read_staged(spark: SparkSession, paths: list[str] | str) -> tuple[DataFrame, DataFrame]:
    """Staged hits of the given files or globs, and the files that could not be read.

    Returns ``(hits, unreadable)``: ``hits`` has one row per hit object with
    its ``file_path``; ``unreadable`` lists ``(file_path, reason)``.

    Files whose lines are all JSON objects (what ``write_staging`` writes)
    are read once, split across tasks.  Other files are told apart by their
    lines: a broken line that opens an array, or no whole hit on any line,
    makes the file one document, which is parsed again as such.  A file with
    whole hits and a broken line is damaged JSON Lines (cut short, say) and
    gives no hits.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.schema(STAGED_WITH_CORRUPT).option("mode", "PERMISSIVE")
    lines = _flat(reader.option("multiLine", False).json(paths))
    odd = checkpoint(lines.groupBy("file_path").agg(
        F.count_if("_not_a_hit").alias("_bad"),
        F.count_if(F.col("hit_id").isNotNull()).alias("_good"),
        F.count_if(F.ltrim("_corrupt").startswith("[")).alias("_arrays"),
    ).filter(F.col("_bad") > 0).select("file_path", ((F.col("_arrays") > 0) | (F.col("_good") == 0)).alias("_document")))
    hits = lines.join(broadcast_if_small(odd.select("file_path")), "file_path", "left_anti")
    # paths only, which the driver holds for every file that Spark reads
    documents = [r.file_path for r in odd.filter("_document").select("file_path").collect()]
    if documents:
        hits = hits.unionByName(_flat(reader.option("multiLine", True).json([unquote(d) for d in documents])))
    unreadable = (hits.filter("_not_a_hit").select("file_path", F.lit("not valid JSON").alias("reason"))
                  .unionByName(odd.filter(~F.col("_document")).select("file_path", F.lit("incomplete JSON lines").alias("reason")))
                  .distinct())
    return hits.filter(~F.col("_not_a_hit")).select(*STAGED_COLUMNS), unreadable


def with_tree_columns(hits: DataFrame) -> DataFrame:
    """Adds ``folder_date`` and ``resource`` from ``YYYY/MM/DD/<resource>/`` in the path."""
    place = F.regexp_extract("file_path", TREE_PATH, 1)
    folder_date = F.translate(F.substring(place, 1, 10), "/", "-").try_cast("date")
    resource = F.nullif(F.substr(place, F.lit(12)), F.lit(""))
    return hits.withColumn("folder_date", folder_date).withColumn("resource", resource)


def read_staging_tree(spark: SparkSession, root: str, skip: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Hits in ``root/YYYY/MM/DD/<resource>/*.json`` (all-digit folders only).

    Anything else in the tree (other folder names, other extensions, files
    at another depth) is ignored, and so are the files whose ``file_path`` is
    in ``skip``; these are not opened.  Returns ``(hits, unreadable)``.
    """
    pattern = os.path.join(root, TREE_GLOB)
    if not glob_exists(spark, pattern):
        return _empty_hits(spark), _empty_unreadable(spark)
    if skip is not None:
        files = spark.read.format("binaryFile").load(pattern).select("path", "_metadata.file_path")
        pattern = [r.path for r in files.join(skip, "file_path", "left_anti").select("path").collect()]
        if not pattern:
            return _empty_hits(spark), _empty_unreadable(spark)
    hits, unreadable = read_staged(spark, pattern)
    return with_tree_columns(hits).filter(F.col("folder_date").isNotNull()), unreadable


def read_staging_day(spark: SparkSession, root: str, day) -> tuple[DataFrame, DataFrame]:
    """One day's folder of the tree; a missing folder gives an empty typed result."""
    d = str(day)[:10]
    pattern = os.path.join(root, d[0:4], d[5:7], d[8:10], "*", "*.json")
    if not glob_exists(spark, pattern):
        return _empty_hits(spark), _empty_unreadable(spark)
    hits, unreadable = read_staged(spark, pattern)
    return with_tree_columns(hits), unreadable


def _empty_hits(spark: SparkSession) -> DataFrame:
    schema = StructType([
        StructField("file_path", StringType()), StructField("source", StringType()),
        StructField("hit_id", StringType()),
        StructField("ts_text", StringType()), StructField("url_path", StringType()),
        StructField("country_name", StringType()), StructField("host", StringType()),
        StructField("file_name", StringType()), StructField("fetched_at", STAGED_HIT["fetched_at"].dataType),
        StructField("folder_date", DateType()), StructField("resource", StringType()),
    ])
    return spark.createDataFrame([], schema)


def _empty_unreadable(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "file_path string, reason string")


def routed_from_staged(staged: DataFrame) -> DataFrame:
    """Staged tree rows back in the routed-hit shape the parser expects."""
    return staged.select(
        "source", "hit_id", "resource", "ts_text", "host", "url_path", "file_name", "country_name", "fetched_at",
        "file_path", "folder_date")
