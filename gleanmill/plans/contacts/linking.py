"""Contact card deduplication, entity resolution and account matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanmill.functions.text import email_key, trim_to_null, phone_key
from gleanmill.operators.components import link_records
from gleanmill.operators.dedup import merge_fields
from gleanmill.operators.matching import match_records
from gleanmill.sources import read_table

MAX_EDIT_DISTANCE = 2


def match_contacts_to_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each card to the account in its postcode with the closest name, within two edits."""
    return match_records(
        read_table(spark, data_dir, "contact_cards"),
        read_table(spark, data_dir, "accounts"),
        ids=("record_id", "account_id"),
        block_on=["postcode"],
        name="name",
        max_distance=MAX_EDIT_DISTANCE,
    )


def merge_contact_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge cards by email into one contact, keeping the latest non-blank value of each field.

    A card without a usable email remains a separate contact.
    """
    fields = ["name", "postcode", "phone"]
    cards = read_table(spark, data_dir, "contact_cards").withColumns(
        {"email_key": email_key("email")}
        | {name: trim_to_null(name) for name in fields}
    )
    fallback_key = F.when(F.col("email_key").isNull(), F.col("record_id"))
    contacts = merge_fields(
        cards,
        ["email_key", fallback_key],
        fields,
        order_by=["captured_on", "record_id"],
        contact_id=F.min("record_id"),
        n_cards=F.count("*"),
    )
    return contacts.select("contact_id", "email_key", *fields, "n_cards")


def contact_keys() -> list[Column]:
    """Return the match keys that link cards to the same entity."""
    return [email_key("email"), phone_key("phone")]


def resolve_contact_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards into entities by transitively linking shared emails or phone numbers."""
    cards = read_table(spark, data_dir, "contact_cards")
    return link_records(cards, "record_id", contact_keys())
