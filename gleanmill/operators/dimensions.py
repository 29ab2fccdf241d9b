"""Slowly changing dimensions (SCD) with stable surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanmill.operators.ordered import OrderedGroups, lead, running_sum
from gleanmill.operators.union import union_by_name
from gleanmill.operators.validation import Predicate, Unique, validate
from gleanmill.scratch import materialize

UNKNOWN_MEMBER = 0


def update_dimension(
    members: DataFrame | None,
    master: DataFrame,
    facts: DataFrame,
    key: str,
    run_id: int,
) -> DataFrame:
    """Upsert ``master`` data and the keys referenced by ``facts`` into an SCD Type 1 dimension.

    Each member has the columns of ``master``, a surrogate ``member_key``, the ``first_run`` it
    appeared in and an ``origin``. The origin is ``inferred`` while only facts reference the member,
    and ``master`` once its attributes arrive, overwriting any earlier ones. A null ``key`` maps to
    the ``unknown`` member, with surrogate key 0. New surrogate keys continue from the highest one
    in ``members``, which is None on the initial load.
    """
    attributes = [name for name in master.columns if name != key]
    placeholders = {"member_key": F.lit(None).cast("long"), "first_run": F.lit(run_id)}
    unknown_member = master.sparkSession.range(1).select(
        F.lit(UNKNOWN_MEMBER).alias("member_key"), F.lit(run_id).alias("first_run")
    )
    # In ascending precedence: the last source containing a key supplies its attributes.
    sources = [
        facts.select(key)
        .distinct()
        .withColumns(placeholders | {"origin": F.lit("inferred")}),
        *([] if members is None else [members]),
        master.withColumns(placeholders | {"origin": F.lit("master")}),
        unknown_member.withColumn("origin", F.lit("unknown")),
    ]
    merged = materialize(
        union_by_name(
            df.withColumn("_rank", F.lit(rank)) for rank, df in enumerate(sources)
        )
        .groupBy(key)
        .agg(
            F.max("member_key").alias("member_key"),
            F.max_by(F.struct("origin", *attributes), "_rank").alias("_described"),
            F.min("first_run").alias("first_run"),
        )
        .select(key, "member_key", "_described.*", "first_run")
    )
    return _assign_surrogate_keys(merged, [key])


def update_versions(
    members: DataFrame | None, versions: DataFrame, key: str
) -> DataFrame:
    """Update an SCD Type 2 dimension with one member per version, plus the unknown member.

    ``versions`` is the full history of each ``key``, with ``valid_from`` and an exclusive
    ``valid_to``. Versions that match ``members`` on ``key`` and ``valid_from`` keep their
    ``member_key``; ``members`` is None on the initial load. A version removed by a backdated change
    is retained with a zero-length validity period, so its surrogate key is never reused.
    """
    natural_key = [key, "valid_from"]
    if members is None:
        unknown_member = versions.sparkSession.range(UNKNOWN_MEMBER, UNKNOWN_MEMBER + 1)
        members = union_by_name([versions.limit(0), unknown_member.toDF("member_key")])
    obsolete = members.join(versions, natural_key, "anti").withColumn(
        "valid_to", F.col("valid_from")
    )
    updated = versions.join(
        members.select(*natural_key, "member_key"), natural_key, "left"
    )
    return _assign_surrogate_keys(
        materialize(union_by_name([updated, obsolete])), natural_key
    )


def validate_versions(members: DataFrame, key: str) -> DataFrame:
    """Return a ``validate`` report checking for unique member keys and non-overlapping versions."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    next_start = F.col("_next_start")
    periods = members.filter(~start.eqNullSafe(end)).select(key, start, end)
    groups = OrderedGroups(periods, [key], ["valid_from"])
    with_next_start = groups.scan(periods, _next_start=lead(start))
    no_overlap = next_start.isNull() | (end <= next_start)
    return union_by_name(
        [
            validate(members, {"member_key_unique": Unique(["member_key"])}),
            validate(
                with_next_start, {"versions_do_not_overlap": Predicate(no_overlap)}
            ),
        ]
    )


def _assign_surrogate_keys(members: DataFrame, order_by: list[str]) -> DataFrame:
    """Assign sequential surrogate keys to new members, continuing from the highest existing key."""
    is_new = F.col("member_key").isNull()
    max_key, n_new = members.agg(F.max("member_key"), F.count_if(is_new)).first()
    if not n_new:
        return members
    new_members = members.filter(is_new)
    numbered = OrderedGroups(new_members, [], order_by).scan(
        new_members, _number=running_sum(F.lit(1))
    )
    with_keys = numbered.withColumn("member_key", F.col("_number") + max_key).drop(
        "_number"
    )
    return union_by_name([members.filter(~is_new), with_keys])
