"""Streaming ingest of staged files: failure and restart, replays, late files."""

import json
import os
import shutil

import pytest

from hitlens import schemas
from hitlens.plans import load
from hitlens.sources.stores import RequestStore


def hit(i, day="2025-03-01", path="/app/search?q=x", country="France"):
    # made-up staged hit documents
    return {"_id": f"id{i}", "_index": "web", "fetched_at": f"{day}T23:00:00Z",
            "_source": {"@timestamp": f"{day}T10:00:{i:02d}Z", "url.path": f"{path}&n={i}",
                        "geo": {"country_name": country}, "destination.address": "main.example"}}


def write(path, hits):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(json.dumps(h) for h in hits) + "\n")


def canonical(store):
    return sorted((r.request_date, r.request_timestamp, r.resource, r.endpoint, r.country,
                   tuple(sorted(r.parameters.items()))) for r in load.canonical_requests(store).collect())


def empty_base(spark):
    from hitlens.sources.tables import Star

    return Star(*(spark.createDataFrame([], s) for s in (
        schemas.STAR_RESOURCES, schemas.STAR_ENDPOINTS, schemas.STAR_COUNTRIES,
        schemas.STAR_REQUESTS, schemas.STAR_PARAMETERS)))


def test_a_retry_with_fewer_dates_leaves_nothing_of_the_failed_load(spark, tmp_path):
    inbox, quarantine = str(tmp_path / "inbox"), str(tmp_path / "quarantine")
    day = os.path.join(inbox, "2025", "03", "01", "APP")
    write(os.path.join(day, "a.json"), [hit(1)])
    write(os.path.join(day, "b.json"), [hit(2, day="2025-01-15")])
    target = RequestStore(spark, str(tmp_path / "store"), base=empty_base(spark))
    os.makedirs(target.root)
    with open(os.path.join(target.root, "_audit"), "w") as f:  # the load fails after its requests are written
        f.write("not a folder")
    with pytest.raises(Exception):
        load.load_staged_requests(spark, inbox, target, quarantine, "again")
    assert target.table("requests").isEmpty()
    os.remove(os.path.join(target.root, "_audit"))
    os.remove(os.path.join(day, "b.json"))
    load.load_staged_requests(spark, inbox, target, quarantine, "again")
    assert len(canonical(target)) == 1 and target.star().parameters.count() == 2
