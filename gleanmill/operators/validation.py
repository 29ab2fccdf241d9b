"""Data quality rules that can be reported on, or enforced before a table is used or published."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.errors import DataQualityError
from gleanmill.functions.columns import all_of, concat_matching_names, all_not_null
from gleanmill.operators.union import union_by_name


@dataclass(frozen=True)
class Predicate:
    """Every row must satisfy the condition; a null result is a violation."""

    condition: Column


def not_null(column: str) -> Predicate:
    """Return a rule that requires ``column`` to be non-null."""
    return Predicate(F.col(column).isNotNull())


@dataclass(frozen=True)
class Unique:
    """Rows must be unique on these columns (null-safe). Each extra duplicate is a violation."""

    columns: Sequence[str]

    def tally(self, df: DataFrame, weight: Column) -> DataFrame:
        key_counts = df.groupBy(*self.columns).agg(F.sum(weight).alias("_rows"))
        return key_counts.select("_rows", (F.col("_rows") - 1).alias("_violations"))


@dataclass(frozen=True)
class ForeignKey:
    """Every non-null value of ``column`` must exist in the ``key`` column of ``table``."""

    column: str
    table: DataFrame
    key: str

    def tally(self, df: DataFrame, weight: Column) -> DataFrame:
        # Aggregating the union of both sides shuffles each key once per task, even with skew.
        child_keys = df.select(F.col(self.column).alias("key"), weight.alias("rows"))
        parent_keys = self.table.select(
            F.col(self.key).alias("key"), F.lit(True).alias("is_known")
        )
        is_orphan = (F.count("is_known") == 0) & F.col("key").isNotNull()
        n_rows = F.sum("rows")
        groups = union_by_name([child_keys, parent_keys]).groupBy("key")
        return groups.agg(
            n_rows.alias("_rows"), F.when(is_orphan, n_rows).alias("_violations")
        )


@dataclass(frozen=True)
class AllReferenced:
    """Every row of ``table`` must be referenced: its unique key must appear in ``found_key``."""

    found_key: Column
    table: DataFrame


Rule = Predicate | Unique | ForeignKey | AllReferenced


def _build_rule_result(rule: str, n_checked: Column, n_violations: Column) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.zeroifnull(n_checked).alias("n_checked"),
        F.zeroifnull(n_violations).alias("n_violations"),
    )


def validate(
    df: DataFrame, rules: Mapping[str, Rule], weight: str | None = None
) -> DataFrame:
    """Return one row per ``rule`` with ``n_checked`` and ``n_violations``.

    Rules that need no grouping of their own share one scan. ``weight`` names a column holding the
    number of records that each row represents.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    reports, shared_aggs = [], []
    for name, rule in rules.items():
        if isinstance(rule, Predicate):
            violations = F.when(rule.condition, 0).otherwise(row_weight)
            shared_aggs.append(
                _build_rule_result(name, F.sum(row_weight), F.sum(violations))
            )
        elif isinstance(rule, AllReferenced):
            n_rows = F.lit(rule.table.count()).cast("long")
            shared_aggs.append(
                _build_rule_result(
                    name, n_rows, n_rows - F.count_distinct(rule.found_key)
                )
            )
        else:
            result = _build_rule_result(name, F.sum("_rows"), F.sum("_violations"))
            reports.append(
                rule.tally(df, row_weight).agg(F.array(result).alias("results"))
            )
    if shared_aggs:
        reports.append(df.agg(F.array(*shared_aggs).alias("results")))
    return union_by_name(reports).select(F.inline("results"))


def enforce(*reports: DataFrame) -> None:
    """Raise ``DataQualityError`` if any of the ``validate`` reports contains a violation."""
    if failed_rules := sorted(
        union_by_name(reports).filter(F.col("n_violations") > 0).collect()
    ):
        messages = (
            f"{row.rule} fails for {row.n_violations} row(s)" for row in failed_rules
        )
        raise DataQualityError("; ".join(messages))


def find_key_violations(df: DataFrame, key: Sequence[str], label: str) -> DataFrame:
    """Return one ``fault`` message per ``key`` value that is duplicated or contains a null."""
    key_json = F.to_json(F.struct(*key), {"ignoreNullFields": "false"})
    message = F.format_string(
        "%s: key %s is in %d row(s)", F.lit(label), key_json, "_rows"
    )
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("_rows"))
        .filter((F.col("_rows") > 1) | ~all_not_null(*key))
        .select(message.alias("fault"))
    )


def raise_on_violations(violations: DataFrame) -> None:
    """Raise ``DataQualityError`` with the first key violation, if there are any."""
    first = violations.orderBy("fault").first()
    if first:
        raise DataQualityError(f"keys must be filled and unique; {first.fault}")


def require_key(df: DataFrame, key: Sequence[str], label: str) -> None:
    """Raise ``DataQualityError`` unless ``key`` is non-null and unique."""
    raise_on_violations(find_key_violations(df, key, label))


def format_violations(violations: Mapping[str, Column]) -> Column:
    """Concatenate the descriptions of a row's violations, or return null for a valid row."""
    return concat_matching_names(violations, "; ")


def set_aside(
    df: DataFrame, violations: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows. Rejected rows get a ``reason`` listing violations."""
    is_valid = all_of(~condition.eqNullSafe(True) for condition in violations.values())
    return df.filter(is_valid), df.filter(~is_valid).withColumn(
        "reason", format_violations(violations)
    )


def build_null_checks(*columns: str) -> dict[str, Column]:
    """Return a named violation condition per column that is true when the column is null."""
    return {f"missing {column}": F.col(column).isNull() for column in columns}
