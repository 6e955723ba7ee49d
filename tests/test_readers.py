"""Test that each file is parsed using its own header. All inputs, even malformed ones, are synthetic."""

import gzip
import json

import pytest

from gridcast import cli
from tests.support import assert_same_rows, hour

TIME_FIRST_HEADER = ",Time,AreaID,UnitName,PsrType,quantity,CountryID\n"
AREA_FIRST_HEADER = ",AreaID,CountryID,PsrType,Time,UnitName,quantity\n"
POINT_HEADER = "StartTime,EndTime,AreaID,UnitName,PsrType,quantity\n"
QUARTER_HOUR_INTERVAL = "2022-03-27T00:00Z,2022-03-27T00:15Z"


def test_import_counts_unparseable_cells_and_rejects_missing_columns(spark, tmp_path):
    generation_dir, load_dir, table_dir = (
        tmp_path / name for name in ("generation", "load", "table")
    )
    generation_dir.mkdir(), load_dir.mkdir()
    (generation_dir / "a.csv").write_text(
        f'{TIME_FIRST_HEADER}7,soon," a,""é""","",b16 ,n/e,2\n', "utf-8"
    )
    (load_dir / "a.csv").write_text(
        f"{AREA_FIRST_HEADER}8,,3,All,2022-03-27 00:00:00.000001,MAW,NaN\n"
    )
    args = ["import", str(generation_dir), str(load_dir), str(table_dir)]
    cli.main(args)
    (load_dir / "b.csv").write_text("Time,quantity\n")
    with pytest.raises(
        ValueError, match="b.csv lacks the columns zone_id, psr_type, area_id"
    ):
        cli.main(args)
    expected = [
        ("generation", 7, 2, "b16 ", None, ' a,"é"', None, None),
        ("load", 8, 3, "All", hour(1 / 3.6e9), None, "MAW", None),
    ]
    assert_same_rows(spark.read.parquet(str(table_dir)), expected)
    assert json.loads((table_dir / "_report.json").read_text()) == {
        "records": 2,
        "unreadable_cells": 2,
    }
