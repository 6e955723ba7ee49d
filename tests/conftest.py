"""Shared pytest fixture for the Spark session."""

import os
from contextlib import chdir
from pathlib import Path

import pytest

from gridcast.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with daylight saving time.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    # Start in a temporary directory so that workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = local_session(memory="6g", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()
