"""The malformed records in these tests are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gleanmill.errors import SchemaConflictError
from gleanmill.functions import forms
from gleanmill.operators.conforming import Field, conform
from gleanmill.operators.discovery import discover_fields
from gleanmill.operators.flatten import flatten_records
from gleanmill.operators.pages import extract_pages, extract_table_rows
from gleanmill.operators.parsing import parse_records
from gleanmill.operators.union import union_sources
from tests.functions.test_json_values import make_malformed_documents, strict_loads
from tests.support import assert_same_rows, collect_rows

FIELDS = {"id": forms.identifier, "amount": forms.money, "memo": forms.text}
SPECIAL_CHARS_MEMO = ' a,"b" <&>\nд '

WELL_FORMED = {
    ("csv", '1,2.50," a,""b"" <&>\nд "'): (1, Decimal("2.5"), SPECIAL_CHARS_MEMO),
    ("json", r'{"memo":" a,\"b\" <&>\nд ","amount":2.50,"id":"1"}'): (
        1,
        Decimal("2.5"),
        SPECIAL_CHARS_MEMO,
    ),
    ("xml", '<r><memo> a,"b" &lt;&amp;>\n&#1076; </memo><id>1</id></r>'): (
        1,
        None,
        SPECIAL_CHARS_MEMO,
    ),
    ("csv", ',"",'): (None, None, None),
    ("csv", '"01",-3,5" nail'): (1, Decimal(-3), '5" nail'),
    ("json", "{}"): (None, None, None),
    ("json", '{"id":null,"amount":"","other":[{}],"memo":1.50}'): (None, None, "1.50"),
    ("json", '{"amount":1234567890.10}'): (None, Decimal("1234567890.10"), None),
    ("xml", "<r/>"): (None, None, None),
    ("xml", '<?xml version="1.0"?>\n<r a="1"> <x><id>9</id></x><id/> </r>\n'): (
        None,
        None,
        None,
    ),
    ("xml", "<r><memo><![CDATA[</r>]]></memo></r>"): (None, None, "</r>"),
    ("json", '{"id":1,"_end":"soon","Amount":9}'): (1, None, None),
    ("json", '{"id":1,"other":' + '{"a":' * 1100 + "1" + "}" * 1101): (1, None, None),
    ("xml", "<r><amount>1.00</amount><AMOUNT>9.99</AMOUNT></r>"): (
        None,
        Decimal(1),
        None,
    ),
    ("xml", "<r><ID>n/a</ID><id>1</id><Memo/><_damaged>x</_damaged></r>"): (
        1,
        None,
        None,
    ),
    ("xml", "<r><memo><![CDATA[<MEMO>]]></memo><!-- <ID> --></r>"): (
        None,
        None,
        "<MEMO>",
    ),
    ("xml", '<r id="7"><id a="b"><!-- c -->1<!-- d --><![CDATA[2]]>3</id></r>'): (
        123,
        None,
        None,
    ),
    ("xml", "<r><memo>a<b>c</b></memo></r>"): (None, None, "a<b>c</b>"),
    ("xml", '<r><id a="b"/><memo a="b"></memo></r>'): (None, None, None),
}
MALFORMED = {
    ("csv", None): "empty record",
    ("xml", ""): "empty record",
    ("CSV", "1,2,a"): "unknown format",
    ("csv", "1,2"): "broken csv",
    ("csv", "1,2,a,b"): "broken csv",
    ("csv", '1,2,"cut off'): "broken csv",
    ("csv", '1,2,"a"b'): "broken csv",
    ("csv", "id,amount,memo"): "invalid id, amount",
    ("csv", '1,"2,5",a'): "invalid amount",
    ("csv", " 1,2,a"): "invalid id",
    ("json", '{"id":1'): "broken json",
    ("json", '{"id":1} {"id":2}'): "broken json",
    ("json", '[{"id":1}]'): "broken json",
    ("json", '{"memo":true}'): "broken json",
    ("json", '{"memo":["a"]}'): "broken json",
    ("json", '{"id":1.0}'): "invalid id",
    ("json", '{"amount":1e2}'): "invalid amount",
    ("json", '{"amount":2.500}'): "invalid amount",
    ("xml", "<r><id>1</id>"): "broken xml",
    ("xml", "<other><id>1</id></other>"): "broken xml",
    ("xml", "<r></r><r></r>"): "broken xml",
    ("xml", "<r></r>tail"): "broken xml",
    ("xml", "<r><memo>a & b</memo></r>"): "broken xml",
    ("xml", "<r><id>1</memo></r>"): "broken xml",
    ("xml", "<r><id> 1</id></r>"): "invalid id",
    ("xml", "<r><id>1</ID></r>"): "broken xml",
    ("xml", "<r><Id>1</ID></r>"): "broken xml",
    ("xml", "<R></R>"): "broken xml",
    ("json", '{"memo":' + "[" * 1100 + "]" * 1100 + "}"): "broken json",
}


def test_parse_records(spark):
    records = spark.createDataFrame(
        [*WELL_FORMED, *MALFORMED], "fmt string, raw string"
    )
    parsed = parse_records(records, "raw", F.col("fmt"), FIELDS, xml_root="r")
    assert_same_rows(
        parsed.select("fmt", "raw", "is_malformed", "fault", *FIELDS),
        [(*record, False, None, *fields) for record, fields in WELL_FORMED.items()]
        + [
            (*record, True, fault, None, None, None)
            for record, fault in MALFORMED.items()
        ],
    )


def test_parse_records_does_not_truncate_long_fields(spark):
    records = spark.createDataFrame([('1,2,"' + 'a""' * 100_000 + '"',)], "raw string")
    assert parse_records(records, "raw", "csv", FIELDS).first().memo == 'a"' * 100_000


def test_conform_distinguishes_missing_from_invalid_values(spark):
    rows = [(1, " 07 ", " N/A "), (2, "x", "1,5"), (3, "null", "much"), (4, None, None)]
    mapping = {
        "id": Field("a", forms.identifier),
        "sum": Field("b", forms.local_money, default=0),
    }
    conformed = conform(
        spark.createDataFrame(rows, "n int, a string, b string"), mapping, keep=["n"]
    )
    assert sorted(collect_rows(conformed)) == [
        (1, 7, 0, []),
        (2, None, Decimal("1.5"), ["id"]),
        (3, None, None, ["sum"]),
        (4, None, 0, []),
    ]


def test_discover_fields(spark):
    texts = [
        '{"a": [1, 2, "x", {"B": null}]}',
        '{"a": [3.5]}',
        '{"a": true} x',
        '"text"',
        "",
        None,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "seen int, text string")
    assert_same_rows(
        discover_fields(
            df.union(df).withColumn("id", -F.col("seen")), "text", "id", "seen"
        ),
        [
            ("$", "object", 2, 0, 1),
            ("$", "invalid", 2, 2, 4),
            ("$", "string", 1, 3, 3),
            ("$.a", "array", 2, 0, 1),
            ("$.a[]", "number", 2, 0, 1),
            ("$.a[]", "string", 1, 0, 0),
            ("$.a[]", "object", 1, 0, 0),
            ("$.a[].B", "null", 1, 0, 0),
        ],
    )


def test_discover_fields_handles_deep_nesting(spark):
    df = spark.createDataFrame(
        [(1, 1, "[" * 12_000 + "]" * 12_000)], "id int, seen int, text string"
    )
    type_counts = discover_fields(df, "text", "id", "seen").groupBy("json_type").count()
    assert collect_rows(type_counts) == [("array", 12_000)]


def test_discover_fields_matches_strict_parser_on_invalid_json(spark):
    texts = make_malformed_documents(3000) + [
        "[,]",
        "[1,]",
        "1,",
        '"a":1',
        '["a":1]',
        "{1}",
        "[]]",
        " 1 ",
    ]
    rows = [(i, strict_loads(text) is ValueError, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "id int, is_damaged boolean, text string")
    for row in discover_fields(df, "text", "id", "is_damaged").collect():
        assert row.first_seen == row.last_seen == (row.json_type == "invalid")


def test_flatten_preserves_all_parent_rows(spark):
    rows = [(1, [(["x", "y"],), None]), (2, []), (3, None)]
    df = spark.createDataFrame(
        rows, "`the.id` int, boxes array<struct<items: array<string>>>"
    )
    flattened = flatten_records(df, ["boxes", "boxes_items"])
    assert flattened.columns == ["the.id", "boxes_no", "boxes_items_no", "boxes_items"]
    assert_same_rows(
        flattened,
        [
            (1, 0, 0, "x"),
            (1, 0, 1, "y"),
            (1, 1, None, None),
            (2, None, None, None),
            (3, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("schema", "explode"),
    [
        ("a struct<b: int>, A_B int", []),
        ("a array<struct<b: int>>, a_b int", ["a"]),
        ("a array<int>, a_no int", ["a"]),
    ],
)
def test_flatten_rejects_column_name_collisions(spark, schema, explode):
    with pytest.raises(SchemaConflictError):
        flatten_records(spark.createDataFrame([], schema), explode)


def test_extract_pages_and_table_rows(spark):
    html = "<title>T</title><a href=b>x</a><a href=tel:1><table class=t><td>0<tr><td>1<td>2</table>"
    df = spark.createDataFrame(
        [("http://h/a", html), ("http://h/", None)], "url string, html string"
    )
    assert_same_rows(
        extract_pages(df, "html", "url"),
        [
            ("http://h/a", "T", "x 0 1 2", ["http://h/b"]),
            ("http://h/", None, None, None),
        ],
    )
    rows = extract_table_rows(df, "html", "t", ["left", "right"], "no")
    assert collect_rows(rows) == [("http://h/a", 0, "1", "2")]


def test_union_aligns_by_name_and_keeps_duplicates(spark):
    first = spark.createDataFrame([(1, "x"), (1, "x")], "id int, name string")
    second = spark.createDataFrame([(2.5, 2)], "size double, id int")
    assert_same_rows(
        union_sources({"a": first, "b": second}, "source"),
        [("a", 1, "x", None), ("a", 1, "x", None), ("b", 2, None, 2.5)],
    )


@pytest.mark.parametrize("other", ["ID string", "id bigint", "source string"])
def test_union_rejects_schema_conflicts(spark, other):
    sources = {
        "a": spark.createDataFrame([], "id int"),
        "b": spark.createDataFrame([], other),
    }
    with pytest.raises(SchemaConflictError):
        union_sources(sources, "source")
