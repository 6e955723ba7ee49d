"""The input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast.domain import COUNTRY_IDS, NATIONAL_AREAS

_BATCH_FILES_PER_CORE = 8

_MASTER_SCHEMA = (
    "row_id bigint, ts timestamp_ntz, zone_id bigint, area_id string, unit_name string, "
    "psr_type string, quantity double, written_at timestamp_ntz"
)
_POINT_LINE_FIELDS = (
    "line_id bigint, file_name string, start_time string, end_time string, area_id string, "
    "unit_name string"
)

SCHEMAS = {
    "countries": "country_id bigint, country string",
    "zones": "zone_id bigint, zone_code string, area_id string, country string",
    "market_documents": (
        "doc_id bigint, zone_code string, area_id string, doc_type string, "
        "period_start timestamp_ntz, period_end timestamp_ntz, fetched_at timestamp_ntz, "
        "body string"
    ),
    "generation_points": (
        f"{_POINT_LINE_FIELDS}, psr_type string, quantity string, landed_at timestamp_ntz"
    ),
    "load_points": f"{_POINT_LINE_FIELDS}, load_mw string, landed_at timestamp_ntz",
    "master_generation": _MASTER_SCHEMA,
    "master_load": _MASTER_SCHEMA,
    "zone_forecasts": (
        "zone_id bigint, area_id string, measure string, ts timestamp_ntz, prediction double, "
        "issued_at timestamp_ntz"
    ),
}


@dataclass(frozen=True)
class Tables:
    """Reader for input tables stored in ``folder`` as ``<name>.parquet`` files or directories."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def masters(self) -> tuple[DataFrame, DataFrame]:
        """Read the load and generation master tables."""
        return self["master_load"], self["master_generation"]

    def masters_and_zones(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read both master tables and the zone lookup table."""
        return *self.masters(), self["zones"]

    def registers(self) -> tuple[DataFrame, DataFrame]:
        """Read the zone and country lookup tables."""
        return self["zones"], self["countries"]

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read a table as a file stream, passing ``options`` to Spark's file source.

        Without options, a backlog is processed in micro-batches sized to the cluster's parallelism.
        """
        max_files = self.spark.sparkContext.defaultParallelism * _BATCH_FILES_PER_CORE
        options = options or {"maxFilesPerTrigger": str(max_files)}
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(**options)
        # The file source requires a directory or a glob, so use a glob to support single files.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as an empty relation."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).filter(F.lit(False))


def national_zones(spark: SparkSession) -> DataFrame:
    """Build the default zone lookup table: one zone per country, sharing its code and ID."""
    zones = [
        F.struct(
            F.lit(country_id).cast("long").alias("zone_id"),
            F.lit(code).alias("zone_code"),
            F.lit(NATIONAL_AREAS[code]).alias("area_id"),
            F.lit(code).alias("country"),
        )
        for code, country_id in COUNTRY_IDS.items()
    ]
    return spark.range(1).select(F.inline(F.array(*zones)))


def standard_countries(spark: SparkSession) -> DataFrame:
    """Build the default lookup table of the nine countries and their IDs."""
    return national_zones(spark).select(F.col("zone_id").alias("country_id"), "country")
