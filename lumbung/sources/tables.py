"""Reading the operational source tables.

Each table is one Parquet dataset under a source folder, named after the
table. Reads always carry the declared schema, so Spark does no inference and
can push filters and column pruning into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lumbung.sources.schemas import REVISION_SCHEMAS, SOURCE_SCHEMAS


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table read with its declared schema."""
    schema = (SOURCE_SCHEMAS | REVISION_SCHEMAS)[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The operational tables a job reads, as lazy DataFrames."""

    shop_orders: DataFrame
    order_lines: DataFrame
    app_users: DataFrame
    user_profiles: DataFrame
    product_details: DataFrame
    products: DataFrame
    product_brands: DataFrame
    principals: DataFrame
    distributors: DataFrame
    depots: DataFrame
    postal_codes: DataFrame
    regions: DataFrame
    # Lookups derived from these tables within one job run (see ``cached``).
    lookup_cache: dict = field(default_factory=dict, compare=False, repr=False)

    def replace(self, **tables: DataFrame) -> "Sources":
        """A copy with some tables swapped, e.g. streamed micro-batches for orders.

        The copy shares the lookup cache; cache entries are keyed by the tables
        they were built from, so swapped tables never reuse a stale lookup.
        """
        current = {name: getattr(self, name) for name in SOURCE_SCHEMAS}
        current.update(tables)
        return Sources(**current, lookup_cache=self.lookup_cache)

    def cached(self, name: str, tables, build):
        """``build()`` once per job run for the given input tables, then reused."""
        key = (name, *[id(getattr(self, t)) for t in tables])
        if key not in self.lookup_cache:
            self.lookup_cache[key] = build()
        return self.lookup_cache[key]


def load_sources(spark: SparkSession, source_dir: str) -> Sources:
    """All twelve source tables under ``source_dir``."""
    return Sources(**{name: read_source(spark, source_dir, name) for name in SOURCE_SCHEMAS})


@dataclass(frozen=True)
class Revisions:
    """The stream of later order states: their headers, and all lines of each."""

    headers: DataFrame
    lines: DataFrame


def load_revisions(spark: SparkSession, source_dir: str) -> Revisions:
    """The order revisions under ``source_dir``."""
    return Revisions(*(read_source(spark, source_dir, name) for name in REVISION_SCHEMAS))
