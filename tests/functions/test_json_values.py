"""Tests for JSON functions, using synthetic malformed documents."""

import json
import random

from gleanmill.functions import json_values


def strict_loads(text, **hooks):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, **hooks)
    except ValueError:
        return ValueError


def make_malformed_documents(count):
    rng = random.Random(5)
    seeds = [
        r'{"sku": "A\"1é", "k": -12.50e+1, "o": {"sku": "inner", "l": [0, true, null]}}',
        '{"k":10,"sku":"7: 8","t":["a","b"]}',
        '{"sku": 5}',
    ]
    documents = list(seeds)
    while len(documents) < count:
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            i = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *"{}[]\",:\\'0-.e \n"])
            text = text[:i] + inserted + text[i + rng.randint(0, 2) :]
        documents.append(text)
    return documents


def test_string_member_requires_single_valid_object(check):
    invalid = [
        None,
        "",
        " ",
        "null",
        '{"sku": "a"',
        '{"sku": "a"} x',
        '{"sku": "a"}{}',
        '{"sku": "a"},{"_end": 1}]}',
        '[{"sku": "a"}]',
        "{'sku': 'a'}",
        '{"sku": "a", "k": NaN}',
        '{"SKU": "a"}',
        '{"sku": 1}',
        '{"x": {"sku": "a"}}',
    ]
    valid = {
        ' {"sku": " a\\n"}\n': " a\n",
        '{"sku": ""}': "",
        '{"x":{"y":1,"y":2},"sku":"a"}': "a",
    }
    check(
        lambda v: json_values.get_string_member(v, "sku"),
        valid | dict.fromkeys(invalid),
    )


def test_ignores_other_members_regardless_of_name_or_depth(check):
    nested = "[" * 12_000 + '"]"' + "]" * 12_000
    other_members = [
        '"_end":"x"',
        '"_damaged":1',
        f'"deep":{nested}',
        '"long":' + "9" * 5000,
    ]
    cases = {f'{{"sku":"A",{member}}}': "A" for member in other_members}
    cases |= dict.fromkeys(
        [f'{{"sku":"A","deep":{nested[1:]}}}', f'{{"sku":{nested}}}']
    )
    check(lambda v: json_values.get_string_member(v, "sku"), cases)


def test_preserves_member_types(check):
    def make_extractor(convert):
        return lambda v: convert(json_values.parse_object_members(v, ["k"])["k"])

    invalid_integers = [
        '{"k": 1.0}',
        '{"k": 1e2}',
        '{"k": "1"}',
        '{"k": 9223372036854775808}',
    ]
    check(
        make_extractor(json_values.as_integer),
        {'{"k": -9223372036854775808}': -(2**63)} | dict.fromkeys(invalid_integers),
    )
    check(
        make_extractor(json_values.as_boolean),
        {'{"k": false}': False, '{"k": "true"}': None},
    )


def test_string_member_matches_strict_parser(evaluate):
    def get_expected_sku(text):
        value = strict_loads(text)
        sku = value.get("sku") if isinstance(value, dict) else None
        return sku if isinstance(sku, str) else None

    documents = make_malformed_documents(4000)
    actual = evaluate(lambda v: json_values.get_string_member(v, "sku"), documents)
    assert list(zip(documents, actual)) == [
        (text, get_expected_sku(text)) for text in documents
    ]


def test_quote_numbers_preserves_formatting_and_syntax_errors(evaluate):
    documents = make_malformed_documents(4000) + ["{1: 2}", '{"a": 01}', '{"a": 1.}']
    for text, quoted in zip(documents, evaluate(json_values.quote_numbers, documents)):
        assert strict_loads(quoted) == strict_loads(
            text, parse_int=str, parse_float=str
        ), text


def test_outline_preserves_keys_types_and_syntax_errors(evaluate):
    def mask_values(value):
        if isinstance(value, dict):
            return {name: mask_values(child) for name, child in value.items()}
        if isinstance(value, list):
            return [mask_values(child) for child in value]
        return {str: "", int: 0, float: 0}.get(type(value), value)

    documents = make_malformed_documents(4000)
    for text, outline in zip(documents, evaluate(json_values.outline, documents)):
        assert strict_loads(outline) == mask_values(strict_loads(text)), text


def test_long_documents(evaluate):
    document = json.dumps(
        {"trace": 'a"\n' * 100_000, "numbers": [1] * 50_000, "sku": "last"}
    )
    assert evaluate(lambda v: json_values.get_string_member(v, "sku"), [document]) == [
        "last"
    ]
    assert json.loads(evaluate(json_values.outline, [document])[0])["trace"] == ""
