"""Shared fixtures: one local SparkSession and the landed test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def feed_frame(spark, lines, batch_id="20260202T000000", source_file="feed/a/c000.jsonl"):
    """Feed-line rows built from plain strings, numbered from 1."""
    rows = [(batch_id, source_file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "batch_id string, source_file string, line_no bigint, line string")


def body_frame(spark, bodies, batch_id="20260202T000000", prefix="catalogue"):
    """Response-body rows, one file per body."""
    rows = [(batch_id, f"{prefix}/{batch_id}/c{i:03d}.json", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "batch_id string, source_file string, body string")
