"""Explicit schemas of every table the library reads or writes.

Reading with a declared schema skips inference, pins key types to ``long``
and lets a missing optional column read as null instead of failing.
"""

from pyspark.sql.types import (
    DateType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

GEO = StructType([StructField("country_name", StringType())])

WEB_HITS = StructType([
    StructField("hit_id", StringType()),
    StructField("index_name", StringType()),
    StructField("ts_text", StringType()),
    StructField("host", StringType()),
    StructField("url_path", StringType()),
    StructField("geo", GEO),
    StructField("fetched_at", TimestampType()),
])

FTP_HITS = StructType([
    StructField("hit_id", StringType()),
    StructField("index_name", StringType()),
    StructField("ts_text", StringType()),
    StructField("host", StringType()),
    StructField("file_name", StringType()),
    StructField("url_path", StringType()),
    StructField("geo", GEO),
    StructField("fetched_at", TimestampType()),
])

ROUTING_RULES = StructType([
    StructField("resource_name", StringType()),
    StructField("destination_host", StringType()),
    StructField("pattern", StringType()),
])

STAR_RESOURCES = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
])

STAR_COUNTRIES = STAR_RESOURCES

STAR_ENDPOINTS = StructType([
    StructField("id", LongType()),
    StructField("path", StringType()),
    StructField("resource_id", LongType()),
])

STAR_REQUESTS = StructType([
    StructField("id", LongType()),
    StructField("request_date", DateType()),
    StructField("resource_id", LongType()),
    StructField("endpoint_id", LongType()),
    StructField("request_timestamp", TimestampType()),
    StructField("country_id", LongType()),
])

STAR_PARAMETERS = StructType([
    StructField("id", LongType()),
    StructField("request_id", LongType()),
    StructField("request_date", DateType()),
    StructField("param_name", StringType()),
    StructField("param_value", StringType()),
])

WIDE_REQUESTS = StructType([
    StructField("request_date", DateType()),
    StructField("request_timestamp", TimestampType()),
    StructField("resource", StringType()),
    StructField("endpoint", StringType()),
    StructField("country", StringType()),
    StructField("parameters", StringType()),
    StructField("synced_at", TimestampType()),
])

# One routed hit, the shape written to and read back from the staging area.
ROUTED_HIT = StructType([
    StructField("source", StringType()),
    StructField("hit_id", StringType()),
    StructField("resource", StringType()),
    StructField("ts_text", StringType()),
    StructField("host", StringType()),
    StructField("url_path", StringType()),
    StructField("file_name", StringType()),
    StructField("country_name", StringType()),
    StructField("fetched_at", TimestampType()),
])

# A staged hit document: the exported ``_source`` keeps the log store's field
# names, including the literal dotted keys.
STAGED_SOURCE = StructType([
    StructField("@timestamp", StringType()),
    StructField("url.path", StringType()),
    StructField("geo", GEO),
    StructField("destination.address", StringType()),
    StructField("file_name", StringType()),
])

STAGED_HIT = StructType([
    StructField("_id", StringType()),
    StructField("_index", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("_source", STAGED_SOURCE),
])

# The canonical request row: the store and the wide table are projections.
REQUEST = StructType([
    StructField("request_date", DateType()),
    StructField("request_timestamp", TimestampType()),
    StructField("resource", StringType()),
    StructField("endpoint", StringType()),
    StructField("country", StringType()),
    StructField("parameters", MapType(StringType(), StringType())),
])

TABLE_SCHEMAS = {
    "web_hits": WEB_HITS,
    "ftp_hits": FTP_HITS,
    "routing_rules": ROUTING_RULES,
    "star_resources": STAR_RESOURCES,
    "star_countries": STAR_COUNTRIES,
    "star_endpoints": STAR_ENDPOINTS,
    "star_requests": STAR_REQUESTS,
    "star_parameters": STAR_PARAMETERS,
    "wide_requests": WIDE_REQUESTS,
}
