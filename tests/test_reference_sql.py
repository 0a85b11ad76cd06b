"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import duckdb
import pytest

from orbitlens.plans import catalogue, feed, modelling, streams, topic
from orbitlens.plans.oracles import REFERENCE_SQL
from tests.compare import assert_same_rows

TABLES = ("sbdb_catalogue", "orbit_class_codes", "feed_pages", "approach_messages")
JOB_MODULES = (catalogue, modelling, feed, topic, streams)
# Queries that may return any one of several tied rows: compare these columns only.
OPEN_CHOICE = {"catalogue_dedup": ("id", "epoch")}


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duck(folder: str):
    con = duckdb.connect()
    # A non-UTC session zone: the reference SQL must not depend on it.
    con.execute("SET TimeZone = 'America/New_York'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    result = job(name)(spark, folder)
    got = [tuple(r) for r in result.collect()]
    cursor = duck(folder).execute(REFERENCE_SQL[name])
    expected = cursor.fetchall()
    names = [d[0].lower() for d in cursor.description]
    assert [c.lower() for c in result.columns] == names
    if name in OPEN_CHOICE:
        pick = [names.index(c.lower()) for c in OPEN_CHOICE[name]]
        got = [tuple(r[i] for i in pick) for r in got]
        expected = [tuple(r[i] for i in pick) for r in expected]
    assert_same_rows(got, expected, name)
