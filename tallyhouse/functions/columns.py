"""Small general-purpose column expressions."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    explode,
    lit,
    when,
    xxhash64,
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def count_or_zero(count: Column | str) -> Column:
    """Replace a null count, such as from an outer join or an empty sum, with zero."""
    return coalesce(count, lit(0)).cast("bigint")


def position_in(value: Column, codes: Sequence[str]) -> Column:
    """Return the zero-based index of a value in ``codes``, or null if it is not found."""
    return coalesce(*[when(value == code, index) for index, code in enumerate(codes)])


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value from 0 to 1 that is stable across recomputation."""
    return xxhash64(*columns) / float(2**64) + 0.5


def optimization_barrier(value: Column) -> Column:
    """Prevent Catalyst from inlining an expensive expression into every filter that uses it.

    Filters are pushed through projections by substitution, but not through a generator. Use it
    as a top-level expression in ``select`` or ``withColumn``.
    """
    return explode(array(value))
