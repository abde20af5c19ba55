"""Shared fixtures: one local Spark session, the stored test tables and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from sitesift.session import local_session

TABLES = ["web_captures", "crawl_seeds", "collection_lines", "lang_samples", "stop_words", "extract_rules"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = local_session(cores=4, shuffle_partitions=8, app="sitesift-tests")
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck(table_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(table_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(table_dir: str, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in duck(table_dir).sql(sql).fetchall()), key=repr)


def assert_same_rows(df, table_dir: str, sql: str):
    got, want = rows_of_spark(df), rows_of_sql(table_dir, sql)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]


@pytest.fixture(scope="session")
def rules(spark, sf001):
    from sitesift.sources.rules import load_rules
    from sitesift.sources.tables import read_rules

    return load_rules(read_rules(spark, sf001))


@pytest.fixture(scope="session")
def stops(spark, sf001):
    from sitesift.sources.rules import load_stop_words
    from sitesift.sources.tables import read_stop_words

    return load_stop_words(read_stop_words(spark, sf001))
