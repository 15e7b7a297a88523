"""Column expression helpers for labels, lookups and searches."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with SQL ``OR``."""
    return reduce(or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with SQL ``AND``."""
    return reduce(and_, conditions)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none matches."""
    matches = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*matches, F.lit(otherwise).cast("string"))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of all labels whose condition is true."""
    matches = [F.when(condition, label) for label, condition in conditions.items()]
    return F.array_compact(F.array(*matches))


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal of numbers or dates, sending all values to the JVM in one call."""
    items = F.split(F.lit(",".join(map(str, values))), ",") if values else F.array()
    return items.cast(f"array<{element_type}>")


def count_below(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements of an ascending array strictly below ``value``, using binary search."""
    strides = [1 << bit for bit in reversed(range(max_length.bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        is_below = F.get(sorted_array, count + stride - 1) < value
        return F.when(is_below, count + stride).otherwise(count)

    return F.aggregate(literal_array(strides, "int"), F.lit(0), advance)
