"""Provide a writable copy of the input so that queries never modify the source tables."""

from pyspark.sql import SparkSession

from seatwise.jobs.load import stage_tables
from seatwise.sources.scratch import new_scratch_folder
from seatwise.sources.store import Release
from seatwise.sources.tables import read_table


def ensure_working_copy(
    spark: SparkSession, folder: str, target: str | None, *tables: str
) -> str:
    """Copy any missing ``tables`` from the input folder into the warehouse and return its path."""
    release = Release(spark, target or new_scratch_folder(spark, "warehouse"))
    if missing := {
        name: read_table(spark, folder, name) for name in tables if name not in release
    }:
        stage_tables(release, missing).publish()
    return release.root
