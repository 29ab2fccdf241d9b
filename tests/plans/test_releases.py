"""Tests for the stored masked release, SCD2 star schema, page index and match weights."""

import hmac

import pytest
from pyspark.sql import functions as F

from gleanmill.errors import DataQualityError
from gleanmill.functions.text import pseudonymize
from gleanmill.operators import enforce
from gleanmill.operators.dimensions import validate_versions
from gleanmill.plans.accounts import masking
from gleanmill.plans.contacts.evidence import estimate_match_weights
from gleanmill.plans.pages.search import read_page_index, search_collected_pages
from gleanmill.plans.warehouse import history
from gleanmill.sources import TableSet, read_published
from tests.plans.rows import with_sequential_ids, order
from tests.support import assert_same_rows, parse_time, collect_rows, write_tables

# Dummy value for tests only.
SECRET = "not a real secret"


@pytest.mark.parametrize("secret", [SECRET, "ü" * 32, "long " * 30])
def test_pseudonymize_matches_standard_hmac(spark, secret):
    actual = spark.range(-7, -6).select(pseudonymize("id", secret)).first()[0]
    assert actual == hmac.digest(secret.encode(), b"-7", "sha256").hex()


def test_masked_release_omits_ids_and_is_validated_first(
    spark, tmp_path, output, monkeypatch
):
    accounts = with_sequential_ids(
        "account_id", [{"postcode": f"1234{n}"} for n in range(10)] + [{}] * 9
    )
    orders = [
        order(order_id, account_id=key) for order_id, key in enumerate([0, 10, None])
    ]
    data_dir = write_tables(spark, tmp_path, accounts=accounts, order_docs=orders * 2)
    monkeypatch.delenv(masking.SECRET_VARIABLE, raising=False)
    with pytest.raises(ValueError, match="needs a secret"):
        masking.publish_masked_accounts(spark, data_dir, output)

    def skip_coarsening(df, *_):
        return df.withColumns({"mask_level": F.lit(0), "group_size": F.lit(10)})

    with monkeypatch.context() as patch, pytest.raises(
        DataQualityError, match="group_is_large"
    ):
        patch.setattr(masking, "coarsen", skip_coarsening)
        masking.publish_masked_accounts(spark, data_dir, output, SECRET)
    assert "orders" not in TableSet(spark, output)

    first_result = masking.publish_masked_accounts(spark, data_dir, output, SECRET)
    monkeypatch.setenv(masking.SECRET_VARIABLE, SECRET)
    assert_same_rows(
        masking.publish_masked_accounts(spark, data_dir, output), first_result
    )
    assert set(collect_rows(first_result, "mask_level", "postcode", "group_size")) == {
        (1, "1234", 10)
    }
    release = TableSet(spark, output)
    assert "account_id" not in release.read("accounts").columns
    assert release.read("orders").columns == [
        "pseudonym",
        "order_month",
        "currency",
        "order_lines",
    ]
    assert release.read("orders").count() == 1


def test_surrogate_keys_are_stable_after_backdated_change(
    spark, tmp_path, output, run_with_a_stop
):
    def make_change(day, op, segment=None):
        return {
            "account_id": 1,
            "changed_at": parse_time(f"2024-03-{day}"),
            "op": op,
            "segment": segment,
        }

    def read_versions_and_fact_keys():
        star = TableSet(spark, output)
        effective_versions = star.read(history.VERSIONS_TABLE).filter(
            "NOT valid_from <=> valid_to"
        )
        facts = collect_rows(
            star.read(history.FACT_TABLE).sort("order_id"), "account_key"
        )
        return dict(collect_rows(effective_versions, "member_key", "segment")), [
            key for (key,) in facts
        ]

    changes = [
        make_change("05", "U", "old"),
        make_change("10", "U", "new"),
        make_change("20", "D", "ignored"),
    ]
    times = [parse_time(f"2024-03-{day}") for day in ("09", "10", "20")] + [None]
    tables = {
        "accounts": [{"account_id": 1, "segment": "old"}],
        "order_docs": [
            order(n, account_id=1, placed_at=time) for n, time in enumerate(times)
        ]
        * 2,
    }
    job = history.revenue_by_segment_at_the_time
    report = run_with_a_stop(
        job, 1, account_changes=with_sequential_ids("seq", changes), **tables
    )
    assert_same_rows(
        report.select("account_state", "segment", "n_lines", "n_versions"),
        [("active", "old", 1, 1), ("active", "new", 1, 1)]
        + [("deleted", None, 1, 1), ("unknown", None, 1, 0)],
    )
    assert read_versions_and_fact_keys() == (
        {1: "old", 2: "new", 3: None},
        [1, 2, 3, 0],
    )

    backdated = with_sequential_ids("seq", [*changes, make_change("08", "U", "new")])
    job(
        spark,
        write_tables(spark, tmp_path / "later", account_changes=backdated, **tables),
        output,
    )
    assert read_versions_and_fact_keys() == (
        {1: "old", 3: None, 4: "new"},
        [4, 4, 3, 0],
    )


def test_overlapping_versions_fail_validation(spark):
    rows = [
        (1, 7, parse_time("01:00"), parse_time("03:00")),
        (2, 7, parse_time("02:00"), None),
        (3, 7, parse_time("04:00"), None),
    ]
    schema = (
        "member_key long, id long, valid_from timestamp_ntz, valid_to timestamp_ntz"
    )
    with pytest.raises(DataQualityError, match="versions_do_not_overlap fails for 2 "):
        enforce(validate_versions(spark.createDataFrame(rows, schema), "id"))


def test_postings_are_unique_and_search_reads_from_index(
    spark, output, run_with_a_stop
):
    pages = {"http://a/": "<title>nut</title>Nut, nut² Гайка", "http://b/": "<p>"}
    fetches = [{"url": url, "status": 200, "html": html} for url, html in pages.items()]
    results = run_with_a_stop(
        search_collected_pages,
        1,
        page_fetches=with_sequential_ids("fetch_id", fetches),
        products=[{"sku": "A", "name": "NUT nut"}, {"sku": "B", "name": "-"}],
    )
    assert collect_rows(results, "sku", "place", "url", "n_terms") == [
        ("A", 1, "http://a/", 1)
    ]
    assert not any("page_fetches" in path for path in results.inputFiles())
    index = read_page_index(spark, output)
    assert_same_rows(index.texts, [("http://a/", 3), ("http://b/", 0)])
    assert_same_rows(
        index.postings, [("nut", "http://a/", 3, 2), ("гайка", "http://a/", 3, 1)]
    )


def test_unsupervised_match_weights_agree_with_most_reviews(spark, sample_dir, output):
    patterns = estimate_match_weights(spark, sample_dir, output)
    n_correct, n_reviews = patterns.agg(F.sum("n_correct"), F.sum("n_reviews")).first()
    assert n_correct / n_reviews >= 0.85
    weights = read_published(spark, f"{output}/match_weights").collect()
    assert [row.field for row in weights] == ["name", "email", "phone"]
    assert all(0 < row.u < 0.1 < 0.5 < row.m < 1 and 0 < row.p < 1 for row in weights)


def test_pairs_in_skewed_postcode_are_counted_without_enumeration(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, match_reviews=[])
    fields = [
        "'p' AS postcode",
        "concat('firm ', id % 3) AS name",
        "concat(id % 2, '@x') AS email",
    ]
    for table, key in [("contact_cards", "record_id"), ("accounts", "account_id")]:
        df = spark.range(100_000).selectExpr(f"id AS {key}", *fields)
        df.write.parquet(f"{data_dir}/{table}.parquet")
    patterns = estimate_match_weights(spark, data_dir)
    assert_same_rows(
        patterns.select("name_agrees", "email_agrees", "phone_agrees", "n_pairs"),
        [(True, True, None, 5 * 10**9), (True, False, None, 5 * 10**9)],
    )
