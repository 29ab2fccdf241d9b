"""Supervised record matching, trained on manual review labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.columns import alias_columns
from gleanmill.functions.text import email_key, trim_to_null, name_words, phone_key
from gleanmill.functions.times import instant
from gleanmill.models.classification import fit_classifier
from gleanmill.operators.joins import Lookup, enrich
from gleanmill.scratch import materialize
from gleanmill.sources import read_table

# Name similarity is zero at or above this edit distance.
UNRELATED_DISTANCE = 6


def _normalize_record(record: Column) -> Column:
    """Normalize a record's fields for comparison, ignoring name case, punctuation and word order."""
    words = F.sort_array(name_words(record["name"]))
    return F.struct(
        words.alias("words"),
        F.nullif(F.array_join(words, " "), F.lit("")).alias("name"),
        F.transform(words, lambda word: F.substring(word, 1, 1)).alias("initials"),
        trim_to_null(record["postcode"]).alias("postcode"),
        F.substring_index(email_key(record["email"]), "@", 1).alias("mailbox"),
        phone_key(record["phone"]).alias("phone"),
    )


def _build_match_features(card: Column, account: Column) -> dict[str, Column]:
    """Build match features in [0, 1]. A missing field counts neither for nor against a match."""
    distance = F.levenshtein(card["name"], account["name"], UNRELATED_DISTANCE)
    shares_word = F.arrays_overlap(card["words"], account["words"])
    features = {
        "name_closeness": F.when(distance >= 0, 1 - distance / UNRELATED_DISTANCE),
        "name_shares_word": shares_word,
        "name_abbreviated": shares_word & (card["initials"] == account["initials"]),
        "name_contained": shares_word
        & (F.size(F.array_except(account["words"], card["words"])) == 0),
    }
    for field in ("postcode", "mailbox", "phone"):
        features[f"same_{field}"] = card[field] == account[field]
        features[f"other_{field}"] = card[field] != account[field]
    return {
        name: F.zeroifnull(value.cast("double")) for name, value in features.items()
    }


def learn_record_matcher(
    spark: SparkSession, data_dir: str, train_before: str = "2024-05-01"
) -> DataFrame:
    """Predict the match probability of every card-account pair in the review queue.

    The model is trained on labeled pairs queued before ``train_before``. Its features use only
    name, postcode, email and phone comparisons, never ids.
    """

    def build_lookup(table: str, key: str, alias: str) -> Lookup:
        fields = F.struct("name", "postcode", "email", "phone")
        return Lookup(
            read_table(spark, data_dir, table).withColumn(alias, fields), key, [alias]
        )

    cards = build_lookup("contact_cards", "record_id", "card")
    accounts = build_lookup("accounts", "account_id", "account")
    reviews = enrich(read_table(spark, data_dir, "match_reviews"), [cards, accounts])
    pairs = reviews.withColumns(
        {side: _normalize_record(F.col(side)) for side in ("card", "account")}
    )

    id_cols = ["review_id", "record_id", "account_id"]
    features = _build_match_features(F.col("card"), F.col("account"))
    is_training = (F.col("queued_at") < instant(train_before)) & F.col(
        "is_match"
    ).isNotNull()
    examples = materialize(
        pairs.select(
            *id_cols,
            "is_match",
            is_training.alias("is_training"),
            *alias_columns(features),
        )
    )
    score = fit_classifier(examples.filter("is_training"), list(features), "is_match")
    scored = examples.select(*id_cols, "is_training", score.alias("score"))
    return scored.withColumn("predicted", F.col("score") >= 0.5)
