"""Typed access to the input tables."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.dates import date_literal
from seatwise.sources.schemas import (
    BUSINESS_COLUMNS,
    COLUMN_DEFAULTS,
    LATER_NAMES,
    SCHEMAS,
    STAGED_NAMES,
    to_ddl,
)


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from an input folder using its declared schema."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(table_path(folder, name))


def read_with_defaults(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with :func:`read_table`, applying defaults for columns missing from the files.

    Nulls in existing columns are preserved.
    """
    df = read_table(spark, folder, name)
    columns = SCHEMAS[name]
    cols_with_defaults = columns.keys() & COLUMN_DEFAULTS.keys()
    if not cols_with_defaults:
        return df
    missing_cols = cols_with_defaults - set(
        spark.read.parquet(table_path(folder, name)).columns
    )
    return df.withColumns(
        {
            column: F.lit(COLUMN_DEFAULTS[column]).cast(columns[column])
            for column in missing_cols
        }
    )


def read_staged(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the four staging tables of a raw batch, keyed by target warehouse table."""
    return {
        table: read_with_defaults(spark, folder, staged)
        for table, staged in STAGED_NAMES.items()
    }


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    null_cols = [F.lit(None).cast(dtype).alias(name) for name, dtype in columns.items()]
    return spark.range(0).select(*null_cols)


class Tables:
    """The four warehouse tables, loaded lazily, and their reporting date."""

    def __init__(self, reader: Callable[[str], DataFrame], as_of: date | None = None):
        """``reader`` loads a table by name. ``as_of`` sets an earlier reporting date."""
        self._read = cache(reader)
        self._as_of = as_of

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, as_of: date | None = None
    ) -> "Tables":
        """Load the tables from a folder containing a ``<table>.parquet`` for each."""
        return cls(partial(read_table, spark, folder), as_of)

    @classmethod
    def a_year_later(cls, spark: SparkSession, folder: str) -> "Tables":
        """Load the tables from a folder, taking deals and usage from its later extract."""
        facts = {
            name: read_table(spark, folder, extract)
            for name, extract in LATER_NAMES.items()
        }
        return cls.from_folder(spark, folder).replacing(**facts)

    @classmethod
    def from_frames(cls, as_of: date | None = None, **dfs: DataFrame) -> "Tables":
        """Wrap existing DataFrames, passed by table name."""
        return cls(dfs.__getitem__, as_of)

    @property
    def accounts(self) -> DataFrame:
        """One row per customer, in its current state."""
        return self._read("accounts")

    @property
    def tiers(self) -> DataFrame:
        """The rate card: price, cost and entitlements per tier."""
        return self._read("tiers")

    @property
    def deals(self) -> DataFrame:
        """The ledger: one row per won, lost or open opportunity."""
        return self._read("deals")

    @property
    def usage_snapshots(self) -> DataFrame:
        """One row per account and snapshot date, normally a month end."""
        usage_df = self._read("usage_snapshots")
        if self._as_of is None:
            return usage_df
        return usage_df.where(F.col("recorded_date") <= date_literal(self._as_of))

    @cached_property
    def _last_recorded(self) -> date | None:
        return self._read("usage_snapshots").agg(F.max("recorded_date")).first()[0]

    @cached_property
    def reporting_date(self) -> date | None:
        """The latest snapshot date, or ``as_of`` if earlier; never the system date.

        It is collected once and used as a literal in query plans, enabling predicate pushdown.
        """
        return min(filter(None, [self._as_of, self._last_recorded]), default=None)

    @cached_property
    def snapshot_date(self) -> date | None:
        """The date for comparing active and contracted seats; ``None`` without snapshots.

        This is the latest snapshot date. For an earlier ``as_of`` it is the last month end with
        snapshots, if there is one, since mid-month snapshots cover only a few accounts.
        """
        if self.reporting_date == self._last_recorded:
            return self._last_recorded
        recorded_date = F.col("recorded_date")
        month_end = F.max(
            F.when(recorded_date == F.last_day(recorded_date), recorded_date)
        )
        return self.usage_snapshots.agg(
            F.coalesce(month_end, F.max(recorded_date))
        ).first()[0]

    @cached_property
    def first_signup(self) -> date | None:
        """The earliest account signup date, which marks the start of monthly reports."""
        return self.accounts.agg(F.min("signup_date")).first()[0]

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables replaced."""

        def read(name: str) -> DataFrame:
            return overrides[name] if name in overrides else self._read(name)

        return Tables(read, self._as_of)

    def by_name(self) -> dict[str, DataFrame]:
        """Return all four tables keyed by name, dimensions before facts."""
        return {name: getattr(self, name) for name in BUSINESS_COLUMNS}
