"""Tests for batch job inputs, outputs, validation and logging."""

import csv
import json
import logging
import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from gridcast import cli, workspace
from gridcast.forecasting.fit import FITTED, INCOMPLETE
from gridcast.functions.clock import instant
from gridcast.plans.model_input import clean_load, model_input
from gridcast.queries import models
from gridcast.sources.storage import Storage
from tests.support import hour


def write_rows(path: Path, header, rows) -> str:
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


def read_rows(directory) -> list[dict]:
    part_files = sorted(Path(directory).glob("part-*.csv"))
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def test_downstream_jobs_run_end_to_end_on_country_level_csv(spark, tmp_path, caplog):
    hours = range(101)
    green_energy_by_country = {3: 50, 8: 20}
    generation_path = write_rows(
        tmp_path / "master_gen.csv",
        ["", "Time", "AreaID", "UnitName", "PsrType", "quantity", "CountryID"],
        [
            (0, hour(n), "A", "MAW", "B16", value, c)
            for n in hours
            for c, value in green_energy_by_country.items()
        ],
    )
    load_path = write_rows(
        tmp_path / "master_load.csv",
        ["", "AreaID", "CountryID", "PsrType", "Time", "UnitName", "quantity"],
        [
            (0, "A", c, "All", hour(n), "MAW", 900 / c)
            for n in reversed(hours)
            for c in (1, 3, 8)
        ],
    )
    data_dir, train_dir, test_dir, model_dir, by_position_path, by_time_path = (
        str(tmp_path / name)
        for name in ("data", "train", "test", "models", "a.json", "b.json")
    )
    for _ in range(2):
        cli.main(["process", generation_path, load_path, data_dir, train_dir, test_dir])
        cli.main(["train", data_dir, model_dir])
        cli.main(["predict", model_dir, by_position_path, by_time_path])

    assert "load_before 303, load_after 202" in caplog.text
    assert "model_input 202, train 80, test 21" in caplog.text
    assert [row["ts"] for row in read_rows(train_dir)] == [
        str(hour(n)) for n in hours[:80]
    ]
    assert [row["row_no"] for row in read_rows(test_dir)] == [
        str(n) for n in hours[80:]
    ]
    assert {(r["green_energy_3"], r["load_3"]) for r in read_rows(test_dir)} == {
        ("50.0", "300.0")
    }
    assert json.loads(Path(by_position_path).read_text()) == {
        "target": {str(n): 8 for n in range(20)}
    }
    assert json.loads(Path(by_time_path).read_text())["target"] == {
        str(hour(n)): 8 for n in hours[81:]
    }


def test_fingerprint_changes_after_same_size_edit(spark, tmp_path):
    file = tmp_path / "response.xml"
    storage = Storage(spark)
    file.write_text("<quantity>10</quantity>")
    os.utime(file, (0, 0))
    original_fingerprint = storage.fingerprint(str(tmp_path))
    assert storage.fingerprint(str(tmp_path)) == original_fingerprint
    file.write_text("<quantity>11</quantity>")
    assert storage.fingerprint(str(tmp_path)) != original_fingerprint


def test_cluster_session_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:/work/"}
    )
    assert workspace.new_folder(configured_session, "x").startswith("hdfs:/work/x-")
