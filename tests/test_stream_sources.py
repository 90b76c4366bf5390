"""Streams read a table stored as one file and as a folder of files alike."""

import os

import pytest

from lumbung.plans.jobs import initial_load_order_staging
from lumbung.session import new_run_dir
from lumbung.streaming.staging import stream_order_lines_to_staging
from tests.oracle import diff


def test_order_stream_reads_tables_stored_as_folders(spark, small_dir):
    folder = new_run_dir(spark, "tables-as-folders")
    for name in sorted(os.listdir(small_dir)):
        if name.endswith(".parquet"):
            spark.read.parquet(f"{small_dir}/{name}").repartition(2).write.parquet(f"{folder}/{name}")
    got = stream_order_lines_to_staging(spark, folder).collect()
    problem = diff(got, initial_load_order_staging(spark, small_dir).collect())
    assert got and not problem, problem


@pytest.mark.parametrize("value", [106.8275, -6.2, 0.0, 100.0, 99.99996, 0.00012345678, 0.00001234, 179.9999999, -0.5])
def test_coordinates_have_six_significant_digits(spark, value):
    from pyspark.sql import functions as F

    from lumbung.functions.columns import six_significant

    assert spark.range(1).select(six_significant(F.lit(value))).first()[0] == "%.6g" % value
