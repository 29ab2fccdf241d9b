"""Record linkage between contact cards and accounts, based on field agreement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.columns import all_not_null
from gleanmill.functions.text import email_key, trim_to_null, phone_key
from gleanmill.models.linkage import MatchWeights, fit_match_weights
from gleanmill.operators.agreement import (
    Comparison,
    agreement_buckets,
    count_candidate_matches,
    count_patterns,
)
from gleanmill.operators.assignment import assign_greedily
from gleanmill.operators.joins import join_groups
from gleanmill.plans.contacts.linking import MAX_EDIT_DISTANCE
from gleanmill.scratch import create_scratch_folder
from gleanmill.sources import publish, read_table

ID_COLUMNS = ("record_id", "account_id")
MATCH_FIELDS = ("name", "email", "phone")
INITIAL_WEIGHTS = MatchWeights(p=0.1, m=(0.9, 0.9, 0.9), u=(0.1, 0.1, 0.1))


def build_contact_comparison() -> Comparison:
    """Build a comparison allowing two name edits. Case and padding matter only in postcodes."""
    fields = {
        "name": F.lower(trim_to_null("name")),
        "email": email_key("email"),
        "phone": phone_key("phone"),
        "postcode": F.col("postcode"),
    }
    return Comparison(fields, fuzzy="name", max_edits=MAX_EDIT_DISTANCE)


def _read_cards_and_accounts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "contact_cards"), read_table(
        spark, data_dir, "accounts"
    )


def assign_contacts_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match cards to accounts one-to-one, highest weight first.

    A candidate pair agrees on at least two of name, postcode, email and phone, and its ``weight``
    is the number of agreeing fields. Ties are broken by lowest card id, then lowest account id.
    Every card is returned with its candidate count.
    """
    (cards, accounts), comparison = (
        _read_cards_and_accounts(spark, data_dir),
        build_contact_comparison(),
    )
    members = agreement_buckets(
        cards, accounts, ID_COLUMNS, comparison, comparison.subsets(2)
    )
    weight = F.bit_count("agreeing")
    pairs = assign_greedily(members.withColumn("weight", weight)).toDF(
        *ID_COLUMNS, "weight"
    )

    # Inclusion-exclusion: the coefficients sum to 1 over a pair's subsets of 2+ agreeing fields.
    coefficient = F.when(weight % 2 == 0, weight - 1).otherwise(1 - weight)
    candidate_counts = (
        count_candidate_matches(members)
        .groupBy(F.col("id").alias("record_id"))
        .agg(F.sum(coefficient * F.col("n_partners")).alias("n_candidates"))
    )
    return (
        cards.join(pairs, "record_id", "left")
        .join(candidate_counts, "record_id", "left")
        .select(*ID_COLUMNS, F.col("weight").cast("int"), "n_candidates")
        .fillna({"n_candidates": 0})
    )


def estimate_match_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    iterations: int = 50,
) -> DataFrame:
    """Fit unsupervised match weights for name, email and phone, and publish ``match_weights``.

    Uses all card-account pairs, blocked on postcode. Returns each agreement pattern with its
    weight in bits and its match probability. Manual review labels are used only after fitting,
    to count how many agree with the predicted outcome.
    """
    (cards, accounts), comparison = (
        _read_cards_and_accounts(spark, data_dir),
        build_contact_comparison(),
    )
    counts = count_patterns(cards, accounts, comparison, block="postcode")
    fit = fit_match_weights(counts, INITIAL_WEIGHTS, iterations)
    parameters = [(name, m, u, fit.p) for name, m, u in zip(MATCH_FIELDS, fit.m, fit.u)]
    publish(
        spark.createDataFrame(
            parameters, "field string, m double, u double, p double"
        ).coalesce(1),
        f"{output_dir or create_scratch_folder(spark, 'linkage')}/match_weights",
    )

    flags = {f"{name}_agrees": name for name in MATCH_FIELDS}
    patterns = spark.createDataFrame(
        [
            (*pattern, n, fit.weight(pattern), fit.probability(pattern))
            for pattern, n in counts.items()
        ],
        "".join(f"{flag} boolean, " for flag in flags)
        + "n_pairs long, match_weight double, probability double",
    )
    sides = F.col("card"), F.col("account")
    review_counts = (
        read_table(spark, data_dir, "match_reviews")
        .filter(all_not_null("is_match"))
        .join(cards.select("record_id", comparison.values().alias("card")), "record_id")
        .join(
            accounts.select("account_id", comparison.values().alias("account")),
            "account_id",
        )
        .filter(comparison.agrees("postcode", *sides))
        .groupBy(
            *[
                comparison.agrees(name, *sides).alias(flag)
                for flag, name in flags.items()
            ]
        )
        .agg(F.count("*").alias("n_reviews"), F.count_if("is_match").alias("n_matches"))
    )
    n_reviews = F.zeroifnull("n_reviews")
    n_matches = F.zeroifnull("n_matches")
    n_correct = F.when(F.col("probability") >= 0.5, n_matches).otherwise(
        n_reviews - n_matches
    )
    joined = join_groups(patterns, review_counts, list(flags))
    return joined.withColumns({"n_reviews": n_reviews, "n_correct": n_correct}).drop(
        "n_matches"
    )
