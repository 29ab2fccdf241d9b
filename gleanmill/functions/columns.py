"""Helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(as_column(column).isNotNull() for column in columns)


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, terms)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a non-null array of the names whose condition is true, in the given order."""
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.array_compact(F.array(*names).cast("array<string>"))


def concat_matching_names(conditions: Mapping[str, Column], separator: str) -> Column:
    """Concatenate the names whose condition is true, or return null if there are none."""
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.when(F.coalesce(*names).isNotNull(), F.concat_ws(separator, *names))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Prevent downstream filters and projections from recomputing an expensive expression.

    The optimizer inlines ordinary expressions into every filter that it pushes down, but it
    does not inline generator output. Use at most once per ``select``.
    """
    return F.explode(F.array(value))


def array_indices(array: Column) -> Column:
    """Return the zero-based indices of an array's elements."""
    return F.transform(array, lambda _, index: index)


def nesting_depths(is_opening: Column) -> Column:
    """Return the depth after each bracket in an array of opening (true) and closing (false) flags.

    A running sum would copy its result array at every step. Instead, a bracket's rank among those
    of the same type gives the number of preceding brackets of each type, which needs only one sort.
    """

    def compute_depths_for_type(brackets: Column, opening: bool) -> Column:
        def with_depth(index: Column, rank: Column) -> Column:
            balance = 2 * rank + 1 - index
            return F.struct(
                index.alias("at"), (balance if opening else -balance).alias("depth")
            )

        indices = F.filter(
            array_indices(brackets), lambda index: brackets[index] == opening
        )
        return F.transform(indices, with_depth)

    def compute_depths(brackets: Column) -> Column:
        return F.sort_array(
            F.concat(
                compute_depths_for_type(brackets, True),
                compute_depths_for_type(brackets, False),
            )
        )["depth"]

    return let(is_opening, compute_depths)
