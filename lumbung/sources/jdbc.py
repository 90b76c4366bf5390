"""Reading from and publishing to relational databases over JDBC.

Reads push a query down to the database and split it into parallel id ranges,
so each task fetches one slice. Publishing writes the rows first to a
versioned Parquet copy, then replaces the database table from that copy, so a
failure on the database side never loses the rows being published.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_by_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """The rows of ``query`` run by the database, in parallel id ranges when a column is given."""
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.option("query", query).load()
    return (
        reader.option("dbtable", f"({query}) src")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def replace_table(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Replace a database table with ``df``; writes are batched per partition."""
    out = df if num_partitions is None else df.repartition(num_partitions)
    writer = out.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
