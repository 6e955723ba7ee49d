"""Test reports against hand-calculated results for five hours of synthetic data in two zones.

hour                 0    1    2    3    4
zone 1 (DE) load    10    -   30   30   30     gap interpolated as 20
            green   15   30   20   20   35     plus 50 of nuclear generation in hour 2
zone 3 (NL) load    10    -    -   40   40     gap interpolated as 20 and 30
            green    0   20   30   45   40
"""

import pytest

from gridcast.queries import catalogue
from tests.awkward_tables import registers, write_tables
from tests.support import assert_same_rows, hour

_ = None
H0, H1, H2, H3, H4 = map(hour, range(5))

LOAD = [(1, 0, 10), (1, 2, 20), (1, 2, 40), (1, 3, 30), (1, 4, 30)]
LOAD += [(3, 0, 10), (3, 3, 40), (3, 4, 40)]
GENERATION = [
    *((1, "B16", offset, value) for offset, value in enumerate([15, 30, 20, 20, 35])),
    *((3, "B19", offset, value) for offset, value in enumerate([0, 20, 30, 45, 40])),
    (1, "B14", 2, 50),
    (6, "B01", 4, 1),
    (9, _, 5000, _),
]
FORECASTS = [
    (1, "load", H0, 99, hour(-5)),
    (1, "load", H0, 13, hour(-2)),
    (1, "load", H2, 26, hour(-2)),
    (1, "B16", H0, 11, hour(-2)),
    (3, "load", H0, 10, hour(-2)),
    (3, "load", H2, 30, hour(-2)),
    (3, "B19", H0, 9, hour(-2)),
]
POINTS = [
    ("2022-03-27T00:00Z", "2022-03-27T00:15Z", "7", H2),
    ("2022-03-27 00:00:00", "2022-03-27T01:15+01:00Z", "5", H1),
    ("2022-03-27T00:15Z", "2022-03-27T00:45Z", "1", H1),
    (_, "2022-03-27T01:15Z", "2", H2),
]

EXPECTED = {
    "leader_streaks": [
        (H0, H1, 2, 2, 10, 8),
        (H2, H3, 8, 2, 5, 2),
        (H4, H4, 2, 1, 5, _),
    ],
    "surplus_episodes": [
        (1, H0, H1, 2, 15, 10),
        (1, H4, H4, 1, 5, 5),
        (3, H3, H3, 1, 5, 5),
    ],
    "green_share_summary": [
        (country, month, n_zones, green, load, green / load)
        for country, n_zones, green, load in [
            ("DE", 1, 120, 120),
            ("NL", 1, 135, 140),
            ("all", 2, 255, 260),
        ]
        for month in ("2022-03", "all")
    ],
    "green_definition_effect": [(1, 4, 100, 90, 140, 2, 3), (3, 3, 90, 85, 85, 1, 1)],
    "series_coverage": [
        ("generation", 1, "B16", 5, 0, 5, 0, H0, H4, 1),
        ("generation", 1, "B14", 1, 0, 1, 0, H2, H2, 0.2),
        ("generation", 3, "B19", 5, 0, 5, 0, H0, H4, 1),
        ("generation", 6, "B01", 1, 0, 1, 0, H4, H4, 0.2),
        ("load", 1, "All", 5, 0, 4, 1, H0, H4, 0.8),
        ("load", 3, "All", 3, 0, 3, 0, H0, H4, 0.6),
    ],
    "stalled_load_zones": [(6, "SP", H4, _, _)],
    "imputation_comparison": [(1, 1, 1, 20, 20, _), (3, 2, 0, 50, 0, 30)],
    "interval_granularity": [
        ("load", 1, 15, 2, hour(0.25), hour(0.25), True),
        ("load", 1, 30, 1, hour(0.75), hour(0.75), False),
        ("load", 1, _, 1, hour(1.25), hour(1.25), False),
    ],
    "repeated_point_overcount": [("load", 1, "All", H1, 1, 13, 8)],
    "published_forecast_errors": [
        (1, "load", 2, 12.5**0.5, 3.5, -0.5),
        (1, "B16", 1, 4, 4, -4),
        (3, "load", 1, 0, 0, 0),
        (3, "B19", 1, 9, 9, 9),
    ],
    "published_leader_confusion": [(2, 8, 1, 1), (8, 2, 1, 1)],
    "forecast_surplus_matrix": [
        (H0, _, -2, _, _, _, _, _, -1),
        (H2, _, -26, _, _, _, _, _, -30),
    ],
    "time_bounds": [
        ("generation", "B16", 1, 5, H0, H4),
        ("generation", "B19", 1, 5, H0, H4),
        ("generation", "B14", 1, 1, H2, H2),
        ("generation", "B01", 1, 1, H4, H4),
        ("generation", _, 1, 1, hour(5000), hour(5000)),
        ("load", "All", 2, 8, H0, H4),
    ],
}


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    def build_master(rows):
        return [
            (row_id, hour(offset), zone, "A", "MAW", psr_type, value, H4)
            for row_id, (zone, psr_type, offset, value) in enumerate(rows)
        ]

    tables = {
        "master_load": build_master(
            (zone, "All", offset, value) for zone, offset, value in LOAD
        ),
        "master_generation": build_master(GENERATION),
        "zone_forecasts": [(zone, "A", *rest) for zone, *rest in FORECASTS],
        "load_points": [
            (line_id, "load_Z1.csv", start, end, "A", "MAW", value, landed_at)
            for line_id, (start, end, value, landed_at) in enumerate(POINTS)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), registers() | tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, worked, name):
    assert_same_rows(catalogue()[name](spark, worked), EXPECTED[name])
