"""Electricity market codes and constants shared across jobs."""

# Country codes mapped to the ids used in prediction files. SP is Spain and PO is Poland.
COUNTRY_IDS = {
    "SP": 0,
    "UK": 1,
    "DE": 2,
    "DK": 3,
    "SE": 4,
    "HU": 5,
    "IT": 6,
    "PO": 7,
    "NL": 8,
}

# Country-level market area codes.
NATIONAL_AREAS = {
    "SP": "10YES-REE------0",
    "UK": "10Y1001A1001A92E",
    "DE": "10Y1001A1001A83F",
    "DK": "10Y1001A1001A65H",
    "SE": "10YSE-1--------K",
    "HU": "10YHU-MAVIR----U",
    "IT": "10YIT-GRTN-----B",
    "PO": "10YPL-AREA-----S",
    "NL": "10YNL----------L",
}

# The UK stopped publishing load in mid-2022, so it would show a spurious surplus.
UNMODELLED_COUNTRIES = ("UK",)
MODELLED_COUNTRY_IDS = {
    code: country_id
    for code, country_id in COUNTRY_IDS.items()
    if code not in UNMODELLED_COUNTRIES
}

PRODUCTION_TYPES = tuple(f"B{number:02d}" for number in range(1, 21))

# Production types that count as green for forecasting.
GREEN_TYPES = ("B01", "B09", "B10", "B11", "B12", "B13", "B15", "B16", "B18", "B19")

# The wide export also counts nuclear (B14) and waste (B17) as green.
BROAD_GREEN_TYPES = (
    "B01",
    "B09",
    "B10",
    "B11",
    "B12",
    "B13",
    "B14",
    "B15",
    "B16",
    "B17",
    "B18",
    "B19",
)

# The two kinds of reading and their market document types.
LOAD = "load"
GENERATION = "generation"
DOCUMENT_TYPES = {LOAD: "A65", GENERATION: "A75"}

# Load has no production type; this placeholder is used in tables shared with generation.
LOAD_TYPE = "All"

# The measures forecast for each zone, mapped to their model input columns.
LOAD_MEASURE = {LOAD: "load_mw"}
GREEN_MEASURES = {code: code.lower() for code in GREEN_TYPES}
MEASURES = LOAD_MEASURE | GREEN_MEASURES

# Composite key of a reported series in tables that hold both load and generation.
SERIES_KEYS = ("kind", "zone_id", "psr_type")

# Absolute tolerance for comparing megawatt values.
TOLERANCE_MW = 1e-6

# Default ingestion date range; the end date is exclusive.
DEFAULT_PERIOD = ("2022-01-01", "2023-01-01")
