import os
import time
import uuid
from pathlib import Path

import duckdb
import pytest

from lakewarden import frames, open_session
from lakewarden.operators.catalog import create_database
from lakewarden.schemas import SOURCE_TABLES

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use the process time zone, while the reference SQL uses UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = open_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


@pytest.fixture
def database(spark, tmp_path):
    return create_database(
        spark, f"test_{uuid.uuid4().hex}", location=str(tmp_path / "database")
    )


@pytest.fixture
def chunks_of_three(monkeypatch):
    monkeypatch.setattr(frames, "CHUNK_ROWS", 3)
