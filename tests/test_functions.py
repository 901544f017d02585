"""Tests for the cast, identifier, text and time column functions. The URLs and tokens are synthetic."""

from datetime import date, datetime, timezone

import pytest

from shelflake.functions import casts, identifiers, text, times
from tests.support import evaluate


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def null_cases(*values) -> dict:
    return dict.fromkeys((None, *values))


EXAMPLES = {
    casts.as_double: {
        "12.5": 12.5,
        "-3": -3.0,
        "1E2": 100.0,
        **null_cases(
            "", "n/a", "1 299,-", " 5", "5\n", "NaN", "Infinity", "1e999", "1d", ".5"
        ),
    },
    casts.as_int: {
        "007": 7,
        "-2147483648": -(2**31),
        **null_cases("2147483648", "5.0", "+3", "50+", "", "٣"),
    },
    casts.as_bigint: {str(2**63 - 1): 2**63 - 1, **null_cases(str(2**63))},
    casts.as_boolean: {
        "true": True,
        "false": False,
        **null_cases("True", "1", "yes", ""),
    },
    identifiers.product_id_from_url: {
        "/kettle-d0042.htm": 42,
        "/offer?dq=7": 7,
        "/offer?dq=7&from=x-d8.htm": 8,
        f"/x-d{2**40}.html": 2**40,
        **null_cases("/X-D42.HTM", "/x-d.htm", f"/x-d{'9' * 20}.htm?dq=7"),
    },
    identifiers.product_id_from_href: {
        "/commodities/x/commodities/08/": 8,
        **null_cases("/commodities/8"),
    },
    identifiers.page_offset: {
        '{"limit": 100, "offset": 200}': 200,
        '{"offset": "100"}': 100,
        **null_cases("{}", '{"offset": 1.5}', '{"offset": 1'),
    },
    text.strip_space: {
        " \t\x0b\fa b\r\n": "a b",
        "\xa0a\xa0": "\xa0a\xa0",
        "\x01a": "\x01a",
        " ": "",
        **null_cases(),
    },
    text.collapse_space: {
        " a \t\n b  c ": "a b c",
        "a\xa0\xa0b": "a\xa0\xa0b",
        "\n": "",
        **null_cases(),
    },
    text.words: {
        "Žlutý KŮŇ2x\xa0ok👍": ["žlutý", "kůň", "x", "ok"],
        "12 ...": [],
        **null_cases(),
    },
    text.warranty_months: {
        "24 months": 24,
        " 2 Years ": 24,
        "1 month": 1,
        **null_cases("1000 months", "2years", ""),
    },
    times.parse_iso_time: {
        "2024-03-01T00:30:00+02:00": utc(2024, 2, 29, 22, 30),
        "2024-03-01T00:30:00.25Z": utc(2024, 3, 1, 0, 30, 0, 250_000),
        "2024-03-01T00:30": utc(2024, 3, 1, 0, 30),
        "2024-03-01": utc(2024, 3, 1),
        **null_cases("", "last week", "now", "2024", "2024-02-30T00:00:00Z"),
    },
    times.batch_id: {utc(2026, 5, 1, 0, 30, 5, 999_999): "20260501T003005Z"},
    times.utc_month: {
        utc(2026, 3, 1): date(2026, 3, 1),
        utc(2026, 2, 28, 23, 59, 59): date(2026, 2, 1),
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_function_returns_expected_values_regardless_of_time_zone(
    cluster_like, function
):
    values = list(EXAMPLES[function])
    assert (
        dict(zip(values, evaluate(cluster_like, function, values)))
        == EXAMPLES[function]
    )


def test_extract_request_token_returns_first_non_empty_match(spark):
    pages = ["ucik=u_ ucik=u_a1_B ucik=u_c", "UCIK=u_a", None]
    assert evaluate(
        spark, lambda html: identifiers.extract_request_token(html, "ucik"), pages
    ) == ["u_a1_", "", ""]


def test_join_items_skips_nulls(spark):
    assert evaluate(spark, text.join_items, [["a", None, "", "a"], [], None]) == [
        "a; ; a",
        "",
        "",
    ]
