"""Extract product ids, request tokens and page offsets from URLs, HTML and request parameters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflake.functions.binding import evaluate_once
from shelflake.functions.casts import as_int
from shelflake.functions.json_text import parse_object

# Product id patterns for product page URLs, offer page URLs and links in API responses.
PRODUCT_PAGE_ID = r"-d([0-9]+)\.htm"
OFFER_PAGE_ID = r"dq=([0-9]+)"
API_LINK_ID = r"commodities/([0-9]+)/"

# Tokens from the shop's home page that are required to request review statistics.
REQUEST_TOKENS = {
    "ucik": r"ucik=(u_[a-z0-9_]+)",
    "pgrik": r"pgrik=(p_[a-z0-9_]+)",
}


def product_id_from_url(url: Column) -> Column:
    """Extract the id from a product page URL, falling back to the offer page pattern. Null on 64-bit overflow."""
    return F.coalesce(
        _first_match(url, PRODUCT_PAGE_ID), _first_match(url, OFFER_PAGE_ID)
    ).try_cast("bigint")


def product_id_from_href(href: Column) -> Column:
    """Extract the product id from an API response's self link, or null if there is none."""
    return _first_match(href, API_LINK_ID).try_cast("bigint")


def extract_request_token(html: Column, name: str) -> Column:
    """Extract the first token with the given name from home page HTML, or '' if there is none."""
    return F.coalesce(F.regexp_extract(html, REQUEST_TOKENS[name], 1), F.lit(""))


def page_offset(request_params: Column) -> Column:
    """Return the request's `offset` parameter, or null if it is missing or invalid."""
    return F.when(
        request_params != "{}",
        evaluate_once(parse_object(request_params, "offset string")["offset"], as_int),
    )


def _first_match(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
