"""Shared fixtures: the Spark session, sample datasets and factories for small test tables."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinetrace.session import build_session
from kinetrace.sources.tables import SCHEMAS
from tests.odd_tables import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny jobs, so tune the JVM for start-up time.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.python.unix.domain.socket.dir": "/tmp",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def write_rows(spark):
    """Write tuples as one Parquet file with the schema of a named input table."""

    def write(path, table_name: str, rows: list[tuple]) -> None:
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        path.parent.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        staging_path = path.with_name(f".{path.name}")
        pq.write_table(
            pa.Table.from_pylist(records, schema), staging_path, row_group_size=5000
        )
        staging_path.rename(path)

    return write


@pytest.fixture(scope="session")
def make_tables(write_rows, tmp_path_factory):
    """Build a data directory from tuples; omitted tables are written empty."""

    def make(**tables: list[tuple]) -> str:
        tables_dir = tmp_path_factory.mktemp("tables")
        for name in SCHEMAS:
            write_rows(tables_dir / f"{name}.parquet", name, tables.get(name, []))
        return str(tables_dir)

    return make


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def odd_dir(make_tables) -> str:
    return make_tables(**odd_tables())


@pytest.fixture(scope="session")
def empty_dir(make_tables) -> str:
    return make_tables()


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
