"""End-to-end CLI test and helpers for checking stored models against brute-force fits."""

import csv
import json
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest

from gridcast import cli
from gridcast.forecasting.spec import Estimator
from gridcast.plans.model_input import model_input
from gridcast.queries import models as queries
from gridcast.queries.ingestion_sql import UPSERT_HOURLY_MASTERS
from gridcast.queries.processing_sql import BUILD_WIDE_TRAIN_TEST
from gridcast.queries.surplus import observed_surplus_leader
from tests import brute_force_models as brute
from tests.support import hour

TOLERANCE = 1e-7
HOUR = timedelta(hours=1)


def predict_one_step(model: brute.Model, position: int, values) -> float:
    raw_features = np.array(model.series.features(position, values))
    return model.intercept + model.scaled(raw_features) @ model.coefficients


def validate_stored_model(reference_model: brute.Model, row) -> brute.Model:
    """Assert that the stored model attains the minimum objective value, then return it.

    Collinear seasonal features mean the optimal coefficients may not be unique.
    """
    stored_model = replace(
        reference_model, intercept=row.intercept, coefficients=row.coefficients
    )
    assert stored_model.objective == pytest.approx(
        reference_model.objective, rel=1e-9, abs=1e-12
    )
    return stored_model


def test_cli_pipeline_end_to_end(spark, tmp_path, caplog):
    # Synthetic master tables in which the Netherlands has the highest surplus.
    # Each includes a spike and an out-of-range timestamp.
    header = ",Time,AreaID,UnitName,PsrType,quantity,CountryID\n"
    feeds = [("gen", "B16", {3: 50, 8: 20}), ("load", "All", {3: 300, 8: 100})]
    for name, psr_type, quantities in feeds:
        fields = [
            f"A,MAW,{psr_type},{qty},{country}\n" for country, qty in quantities.items()
        ]
        lines = [f"{n},{hour(n)},{suffix}" for n in range(50) for suffix in fields]
        lines.append(f"50,{hour(7)},A,MAW,{psr_type},9000,3\n")
        lines.append(f"51,9999-01-01,A,MAW,{psr_type},1,3\n")
        (tmp_path / f"{name}.csv").write_text("".join([header, *lines]))
    (tmp_path / "points").mkdir()
    for name, columns, fields in [
        ("gen_DK_B16", "PsrType,quantity", "B16,50"),
        ("load_DK", "Load", "300"),
        ("load_SE", "Load", "1"),
    ]:
        text = (
            f"StartTime,EndTime,AreaID,UnitName,{columns}\n,{hour(51)},A,MAW,{fields}\n"
        )
        (tmp_path / "points" / f"{name}.csv").write_text(text)

    def run_cli(command: str, *options: str) -> None:
        cli.main([*command.replace("@", f"{tmp_path}/").split(), *options])

    def read_targets(filename: str) -> dict:
        return json.loads((tmp_path / filename).read_text())["target"]

    run_cli("screen @gen.csv @load.csv @sound")
    counts = json.loads((tmp_path / "sound" / "row_counts.json").read_text())
    assert (
        counts["load"]
        == counts["generation"]
        == {"before": 102, "after": 101, "spike": 1}
    )

    masters = "@sound/master_generation.parquet @sound/master_load.parquet"
    with pytest.raises(ValueError, match="lies after the last"):
        run_cli(
            f"process {masters} @data @train @test --first-hour 2023-01-01 --last-hour 2022-01-01"
        )
    options = "--load-header", "{code}_Load", "--last-hour", str(hour(49))
    run_cli(f"process {masters} @data @train @test", *options)
    assert "load_outside 1, load_after 100" in caplog.text
    assert "DK_Load" in spark.read.csv(str(tmp_path / "test"), header=True).columns

    run_cli("train @data @models --lags 3 --test-share 0.1")
    run_cli("predict @models @a.json @b.json --first-position 1")
    assert read_targets("a.json") == {str(position): 8 for position in range(1, 6)}

    for name in ("gen.csv", "load.csv"):
        (tmp_path / name).write_text(
            "".join((tmp_path / name).read_text().splitlines(True)[:-2])
        )
    for _ in range(2):
        run_cli("deliver @gen.csv @load.csv @models @test.csv @test.json")
        run_cli(
            "update @history @points @models @a.json @b.json --seed-masters @gen.csv @load.csv"
        )
    cols, *rows = csv.reader((tmp_path / "test.csv").read_text().splitlines())
    assert (cols[0], cols[1], cols[-1]) == ("", "green_energy_SP", "NL_Load")
    assert (rows[0][0], rows[0][-1]) == ("1", "100.0")
    expected_targets = [
        (str(position), 8 if position > 4 else None) for position in range(1, 11)
    ]
    assert list(read_targets("test.json").items()) == expected_targets
    assert read_targets("b.json") == {str(hour(offset)): 8 for offset in (50, 51, 52)}
    assert "1 zones have new points but no load model" in caplog.text
