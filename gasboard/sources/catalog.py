"""Collector configuration: the available sites and their report endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.sources.tables import validate_schema, schema_ddl, read_table

CATALOG_TABLES = ("sites", "endpoints", "cycle_codes")


def read_settings(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a config table from a data directory, or a JSON file of arrays keyed by table name."""
    if not str(path).endswith(".json"):
        return read_table(spark, path, table)
    schema = f"{table} array<struct<{schema_ddl(table)}>>"
    config_df = spark.read.json(str(path), schema, multiLine=True, mode="FAILFAST")
    return config_df.select(F.inline(table))


class Catalog:
    """The ``sites``, ``endpoints`` and ``cycle_codes`` tables, with validated schemas."""

    def __init__(self, sites: DataFrame, endpoints: DataFrame, cycle_codes: DataFrame):
        self.sites = validate_schema(sites, "sites")
        self.endpoints = validate_schema(endpoints, "endpoints")
        self.cycle_codes = validate_schema(cycle_codes, "cycle_codes")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Catalog:
        """Read the catalog from a data directory, or from a JSON file with one array per table."""
        return cls(*(read_settings(spark, path, table) for table in CATALOG_TABLES))

    def site_endpoints(self) -> DataFrame:
        """Inner join endpoints to their sites on ``site_id``."""
        return self.endpoints.join(self.sites, "site_id")

    def with_site(self, df: DataFrame) -> DataFrame:
        """Enrich ``df`` with endpoint and site columns by ``endpoint_id``, dropping unmatched rows.

        Spark has size estimates for each table but not for their join. Joining them separately
        lets it broadcast each one while it is small, which avoids shuffling ``df``.
        """
        return df.join(self.endpoints, "endpoint_id").join(self.sites, "site_id")

    def cycles(self) -> DataFrame:
        """Return ``(protocol, cycles)``, where ``cycles`` maps cycle number to code and label.

        Protocols without cycles are omitted.
        """
        entries = F.collect_set(
            F.struct("cycle_no", F.struct("cycle_code", "cycle_label"))
        )
        return self.cycle_codes.groupBy("protocol").agg(
            F.map_from_entries(entries).alias("cycles")
        )
