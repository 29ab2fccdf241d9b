"""The names in these tests are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from gleanmill.operators.matching import match_records
from tests.support import assert_same_rows


def make_input_dfs(spark, left, right):
    return (
        spark.createDataFrame(
            [(i, *row) for i, row in enumerate(rows)],
            f"{id_col} int, block int, name string",
        )
        for id_col, rows in (("card", left), ("account", right))
    )


def compare_all_pairs(cards, accounts, max_distance):
    distance = F.levenshtein(
        F.lower(F.trim(cards["name"])), F.lower(F.trim(accounts["name"]))
    )
    best = F.min(
        F.when(
            distance <= max_distance, F.struct(distance.alias("distance"), "account")
        )
    )
    return (
        cards.join(accounts, "block", "left")
        .groupBy("card")
        .agg(best["account"], best["distance"])
    )


def add_typos(rng, name, alphabet):
    for _ in range(rng.randrange(4)):
        i = rng.randrange(len(name) + 1)
        name = name[:i] + rng.choice(["", *alphabet]) + name[i + rng.randrange(2) :]
    return name or alphabet[0]


def test_edge_case_names_and_blocking_keys(spark):
    account_rows = [
        (1, "Дом"),
        (1, "дом "),
        (1, "abcd"),
        (1, "abce"),
        (1, " "),
        (None, "dom"),
        (2, "x"),
    ]
    card_rows = [
        (1, " ДОМ"),
        (1, "abcf"),
        (1, "abcd🌿🌿"),
        (1, ""),
        (1, None),
        (None, "dom"),
        (1, "x"),
        (2, "yz"),
    ]
    cards, accounts = make_input_dfs(spark, card_rows, account_rows)
    assert_same_rows(
        match_records(cards, accounts, ("card", "account"), ["block"], "name", 2),
        [
            (0, 0, 0),
            (1, 2, 1),
            (2, 2, 2),
            *[(i, None, None) for i in range(3, 7)],
            (7, 6, 2),
        ],
    )


@pytest.mark.parametrize(
    ("pattern", "alphabet", "max_distance", "bucket_size"),
    [
        ("{}", "abд🌿", 2, 1000),
        ("{}", "abд", 3, 6),
        ("customer {} of the same old firm", "0123", 2, 4),
    ],
)
def test_repeated_bucket_splitting_preserves_all_matches(
    spark, pattern, alphabet, max_distance, bucket_size
):
    rng = random.Random(7)
    names = [
        pattern.format("".join(rng.choices(alphabet, k=rng.randint(1, 12))))
        for _ in range(500)
    ]
    account_rows = [(rng.choice([0, 0, 0, 1]), name) for name in names]
    card_rows = [
        (block, add_typos(rng, name, alphabet)) for block, name in account_rows
    ]
    cards, accounts = make_input_dfs(spark, card_rows, account_rows)
    matches = match_records(
        cards,
        accounts,
        ("card", "account"),
        ["block"],
        "name",
        max_distance,
        bucket_size,
    )
    assert_same_rows(matches, compare_all_pairs(cards, accounts, max_distance))
