"""Small input tables covering edge cases. All data, including malformed values, is synthetic."""

import math
import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from gridcast.domain import COUNTRY_IDS
from gridcast.sources.tables import SCHEMAS
from tests.support import make_arrow_table, hour

NAN, INF = float("nan"), float("inf")
ABSENT_HOURS = (20, 21, 22, 50)

# Zone 9 has readings but is missing from the zones table; FR is missing from the countries table.
ZONE_COUNTRIES = {
    1: "DE",
    2: "DE",
    3: "NL",
    4: "UK",
    5: "FR",
    6: "SP",
    7: "SE",
    8: "DK",
    10: "IT",
}


def period(
    start="2022-03-27T00:00Z", resolution="PT60M", points=((1, 10),), end=None
) -> str:
    """Build a ``Period`` XML element from (position, quantity) pairs."""
    interval = f"<start>{start}</start><end>{end or '2022-03-27T04:00Z'}</end>"
    points_xml = "".join(
        f"<Point><position>{position}</position><quantity>{quantity}</quantity></Point>"
        for position, quantity in points
    )
    header = (
        f"<timeInterval>{interval}</timeInterval><resolution>{resolution}</resolution>"
    )
    return f"<Period>{header}{points_xml}</Period>"


def generation_series(*periods: str, psr_type="B16", area="AREA") -> str:
    """Build a ``TimeSeries`` XML element for generation data."""
    return (
        f'<TimeSeries><inBiddingZone_Domain.mRID codingScheme="A01">{area}'
        "</inBiddingZone_Domain.mRID><quantity_Measure_Unit.name>MAW</quantity_Measure_Unit.name>"
        f"<MktPSRType><psrType>{psr_type}</psrType></MktPSRType>{''.join(periods)}</TimeSeries>"
    )


def load_series(*periods: str, curve="A01") -> str:
    """Build a ``TimeSeries`` XML element for load data."""
    return (
        "<TimeSeries><mRID>1</mRID><businessType>A04</businessType>"
        f"<objectAggregation>A01</objectAggregation><curveType>{curve}</curveType>"
        "<outBiddingZone_Domain.mRID>AREA</outBiddingZone_Domain.mRID>"
        "<quantity_Measure_Unit.name>MAW</quantity_Measure_Unit.name>"
        f"{''.join(periods)}</TimeSeries>"
    )


_SERIES = generation_series(period())
_SCHEMA_PREFIX = 'xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance"'
_ODD_POINTS = [
    (1, " 2.5\n"),
    ("002", "n/e"),
    (2, -3),
    (9, "1e3"),
    (4, ""),
    (3, "5."),
    (3, "+1"),
]
_ODD_PERIOD = period("2022-03-27T02:00Z", "PT7M", _ODD_POINTS)


def _point_lines(rng: random.Random, is_load: bool) -> list[tuple]:
    def format_timestamp(ts: datetime) -> str | None:
        variants = [
            f"{ts:%Y-%m-%dT%H:%M}Z",
            f"{ts:%Y-%m-%d %H:%M:%S}",
            f"{ts + timedelta(seconds=20):%Y-%m-%d %H:%M:%S}",
            f"{ts + timedelta(hours=1):%Y-%m-%dT%H:%M}+01:00Z",
            f"{ts - timedelta(minutes=210):%Y-%m-%dT%H:%M}-03:30Z",
        ]
        malformed = [
            None,
            "",
            "2022-02-30T00:00Z",
            "2022-03-27T24:00Z",
            "2022-3-27 00:00:00",
        ]
        malformed += [f"{variants[0]}\n", f" {variants[0]}", "2022-03-27T00:00+25:00Z"]
        return rng.choice(
            [f"{ts:%Y-%m-%dT%H:%M}+00:00Z"] * 40 + variants * 3 + malformed
        )

    lines = []
    psr_types = [None] if is_load else ["B16", "B19", "B04"]
    for zone, psr_type, step in product(range(1, 10), psr_types, range(40)):
        name = f"load_Z{zone}.csv" if is_load else f"gen_Z{zone}_{psr_type}.csv"
        names = [name] * 60 + [
            "test.csv",
            f"{name}.bak",
            f"{name}\n",
            name.lower(),
            "gen__x.csv",
        ]
        names += [f"gen_Z{zone}_.csv", f"gen_Z{zone}.csv", f"load_Z{zone}_x.csv"]
        duration = (0.25, 0.5, 1)[zone % 3]
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
            numbers = [
                str(rng.randint(0, 3) * 100),
                "7",
                "7.0",
                " 12.5 ",
                "-4",
                "0",
                "-0",
            ] * 4
            quantity = rng.choice(
                [*numbers, None, "", "n/e", "NaN", "1,250", "1e3", "\t5", ".5"]
            )
            psr_variants = [psr_type] * 20 + [None, "", "b16", "B19 ", " "]
            psr_field = [] if is_load else [rng.choice(psr_variants)]
            end = hour(step * duration)
            times = format_timestamp(
                end - timedelta(hours=rng.choice([duration] * 9 + [-1]))
            ), format_timestamp(end)
            labels = rng.choice(["A", "A", "B", "", None]), rng.choice(["MAW", None])
            landed_at = end + timedelta(hours=rng.choice([0, 1, 3, 3, 3.5, 50]))
            lines.append(
                (rng.choice(names), *times, *labels, *psr_field, quantity, landed_at)
            )
    rng.shuffle(lines)
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _master_rows(
    rng: random.Random, series: list[tuple[int, str | None]], hours: range
) -> list[tuple]:
    rows = []
    for (zone, psr_type), hour_index in product(series, hours):
        level = (
            300
            + 100 * math.sin(hour_index * math.pi / 12 + zone)
            + rng.randint(-20, 20)
        )
        has_stopped = zone == 2 and psr_type in ("All", "B19") and hour_index > 70
        has_started = zone != 1 or psr_type != "B16" or hour_index > -60
        if hour_index in ABSENT_HOURS or has_stopped or not has_started:
            continue
        for _ in range(rng.choice([0, *[1] * 12, 2, 3])):
            offset = rng.choice([0] * 60 + [0.25, 0.5, 0.5, 0.75, 1 / 3.6e9, None])
            quantity = rng.choice(
                [round(level, 1)] * 40 + [None, NAN, INF, -INF, -5.0, level + 9]
            )
            if zone == 7 and psr_type in ("All", "B16"):
                quantity = None
            is_late = hour_index > 100 or zone == 8 or rng.random() < 0.02
            written_at = datetime(2022, 12, 16 if is_late else 1)
            ts = None if offset is None else hour(hour_index + offset)
            rows.append((ts, zone, "A", "MAW", psr_type, quantity, written_at))
    # Copy zone 6's rows to zone 3 so that their countries tie in every hour.
    rows += [(row[0], 3, *row[2:]) for row in rows if row[1] == 6]
    rows.append(
        (hour(hours.stop + 30), 4, "A", "MAW", series[0][1], 1.0, datetime(2022, 12, 1))
    )
    rng.shuffle(rows)
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _forecast_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for zone, measure, hour_index in product(
        range(1, 10), ["load", "B16", "B14", "b16"], range(40)
    ):
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            ts = hour(hour_index + rng.choice([0] * 20 + [0.5]))
            prediction = rng.choice(
                [float(rng.randint(-5, 400))] * 9 + [None, NAN, INF]
            )
            issued_at = ts + timedelta(hours=rng.choice([-20, -5, -5, -0.5, 0, 0.5]))
            rows.append((zone, None, measure, ts, prediction, issued_at))
    return rows + rows[::7]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def registers() -> dict[str, list[tuple]]:
    """Return the country and zone lookup tables for the edge-case data."""
    return {
        "countries": [(country_id, code) for code, country_id in COUNTRY_IDS.items()],
        "zones": [
            (zone, f"Z{zone}", f"A{zone}", code)
            for zone, code in ZONE_COUNTRIES.items()
        ],
    }


def write_empty_tables(folder: Path) -> str:
    """Write the input tables with only the lookup tables populated."""
    return write_tables(folder, registers())
