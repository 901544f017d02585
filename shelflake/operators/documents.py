"""Column definitions and parsers for the three JSON document types of the shop's API.

Spark cannot prune fields inside a JSON string, so each column declares its source fields, and documents are
parsed with a schema covering only the requested columns. Scalars are declared as strings and cast afterwards,
because the API sometimes quotes them.

Extraction is split into `parse` and `unpack` so that responses can be deduplicated between the two steps.
To add a column, add a `FieldExtractor` to the document's mapping below.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.functions.arrays import deduplicate_by_key
from shelflake.functions.binding import evaluate_once
from shelflake.functions.casts import as_bigint, as_boolean, as_double, as_int
from shelflake.functions.identifiers import product_id_from_href
from shelflake.functions.json_text import parse_document
from shelflake.operators.ranking import get_latest_per_key


@dataclass(frozen=True)
class FieldExtractor:
    """A column definition: the source JSON `fields` with their types, and the function that extracts the value.

    `is_excerpt` marks a small value derived from a large field, extracted early to reduce shuffle size.
    """

    fields: Mapping[str, str]
    read: Callable[..., Column] = lambda value: value
    is_excerpt: bool = False


FieldExtractors = Mapping[str, FieldExtractor]


def _text_field(field: str) -> FieldExtractor:
    return FieldExtractor({field: "string"})


def _typed_field(field: str, cast: Callable[[Column], Column]) -> FieldExtractor:
    return FieldExtractor({field: "string"}, cast)


def _discount_pct(price_text: Column, original_text: Column) -> Column:
    price = as_double(price_text)
    original_price = as_double(original_text)
    return F.when(original_price > 0, (original_price - price) / original_price * 100)


def _breadcrumb_name(level: int) -> FieldExtractor:
    fields = {"breadcrumb": "array<struct<category struct<name string>>>"}
    return FieldExtractor(
        fields,
        lambda breadcrumb: F.get(breadcrumb, level)["category"]["name"],
        is_excerpt=True,
    )


def _name_and_value(param: Column) -> tuple[Column, Column]:
    return param["name"].alias("param_name"), F.get(param["values"], 0)["desc"].alias(
        "param_value"
    )


def _has_name_and_value(entry: Column) -> Column:
    return F.isnotnull(entry["param_name"]) & F.isnotnull(entry["param_value"])


def _spec_entries(groups: Column) -> Column:
    """Return parameters with a non-null name and first value, along with their 0-based group and parameter indexes."""

    def build_group_entries(group: Column, group_index: Column) -> Column:
        return F.transform(
            F.coalesce(group["params"], F.array()),
            lambda param, param_index: F.struct(
                group_index.alias("group_index"),
                param_index.alias("param_index"),
                *_name_and_value(param),
            ),
        )

    return F.filter(
        F.flatten(F.transform(groups, build_group_entries)), _has_name_and_value
    )


def _spec_map(groups: Column) -> Column:
    """Map parameter names to values, keeping the first occurrence of each name. Return null if there are none."""
    params = F.flatten(F.array_compact(groups["params"]))
    entries = F.filter(
        F.transform(params, lambda param: F.struct(*_name_and_value(param))),
        _has_name_and_value,
    )
    return evaluate_once(
        deduplicate_by_key(entries, "param_name"),
        lambda deduped: F.when(F.size(deduped) > 0, F.map_from_entries(deduped)),
    )


def _recommendations(related: Column) -> Column:
    """Return the first occurrence of each valid product id, with its price and 1-based position in the source list."""
    recommendations = F.transform(
        related,
        lambda product, index: F.struct(
            as_bigint(product["id"]).alias("related_id"),
            (index + 1).alias("place"),
            as_double(product["price"]).alias("listed_price"),
        ),
    )
    return deduplicate_by_key(
        F.filter(recommendations, lambda entry: F.isnotnull(entry["related_id"])),
        "related_id",
    )


def _variant_ids(groups: Column) -> Column:
    return F.array_compact(
        F.transform(F.flatten(F.array_compact(groups["variants"]))["id"], as_bigint)
    )


def _price_term(
    name: str, cast: Callable[[Column], Column], *versions: Column
) -> Column:
    return cast(F.coalesce(*(version[name] for version in versions)))


def _star_ratings(ratings: Column) -> Column:
    return F.transform(
        ratings,
        lambda entry: F.struct(
            as_int(entry["value"]).alias("star"),
            as_int(entry["count"]).alias("star_count"),
        ),
    )


_PARAMETERS = {
    "parameterGroups": "array<struct<params array<struct<name string, values array<struct<desc string>>>>>>"
}
# The API has renamed this object over time. Names are listed newest first.
_PRICE_TERMS = dict.fromkeys(
    ("priceInfoV3", "priceInfoV2", "priceInfo"),
    "struct<vatRate string, instalments string>",
)
_COMPLAINT = {"complaint": "struct<rate string, description string>"}
_LINKED_PRODUCT = FieldExtractor(
    {"self": "struct<href string>"}, lambda link: product_id_from_href(link["href"])
)

# Columns of the `data` object of a productDetail response, mapped to their API field names.
DETAIL = {
    "is_withdrawn": FieldExtractor({}, lambda: F.isnull("body"), is_excerpt=True),
    "body_product_id": _typed_field("id", as_bigint),
    "name": _text_field("name"),
    "code": _text_field("code"),
    "catalog_number": _text_field("catalog_number"),
    "price": _typed_field("gaPrice", as_double),
    "original_price": _typed_field("cpriceNoCurrency", as_double),
    "category_id": _typed_field("categoryId", as_int),
    "category": _text_field("categoryName"),
    "parent_category": _text_field("gaCategory"),
    "rating": _typed_field("rating", as_double),
    "rating_count": _typed_field("ratingCount", as_int),
    "sales": _typed_field("sales", as_int),
    "warranty": _text_field("warranty"),
    "in_stock": _typed_field("is_in_stock", as_boolean),
    "availability": _text_field("avail"),
    "spec_summary": _text_field("spec"),
    "eshop": _text_field("eshop"),
    "producer_id": _typed_field("producerId", as_int),
    "discount_pct": FieldExtractor(
        {"gaPrice": "string", "cpriceNoCurrency": "string"}, _discount_pct
    ),
    "breadcrumb_section": _breadcrumb_name(0),
    "breadcrumb_category": _breadcrumb_name(1),
    "breadcrumb_subcategory": _breadcrumb_name(2),
    "specs": FieldExtractor(_PARAMETERS, _spec_map),
    "spec_entries": FieldExtractor(_PARAMETERS, _spec_entries),
    "recommendations": FieldExtractor(
        {"related_commodity": "array<struct<id string, price string>>"},
        _recommendations,
    ),
    "variant_ids": FieldExtractor(
        {"variantGroups": "array<struct<variants array<struct<id string>>>>"},
        _variant_ids,
    ),
    "image_urls": FieldExtractor(
        {"imgs": "array<struct<url string>>"},
        lambda images: F.array_compact(images["url"]),
    ),
    "vat_rate": FieldExtractor(
        _PRICE_TERMS, partial(_price_term, "vatRate", as_double)
    ),
    "has_instalments": FieldExtractor(
        _PRICE_TERMS, partial(_price_term, "instalments", as_boolean)
    ),
    "discussion_posts": _typed_field("discussionPostCount", as_int),
}

# Columns of a reviewStats response.
STATS = {
    "body_product_id": _LINKED_PRODUCT,
    "name": _text_field("name"),
    "avg_rating": _typed_field("ratingAverage", as_double),
    "rating_count": _typed_field("ratingCount", as_int),
    "review_count": _typed_field("reviewCount", as_int),
    "recommendation_rate": _typed_field("recommendationRate", as_double),
    "purchase_count_text": _text_field("purchaseCountFormatted"),
    "show_purchase_count": _typed_field("showPurchaseCount", as_boolean),
    "complaint_rate": FieldExtractor(
        _COMPLAINT, lambda complaint: as_double(complaint["rate"])
    ),
    "complaint_description": FieldExtractor(
        _COMPLAINT, lambda complaint: complaint["description"]
    ),
    "star_ratings": FieldExtractor(
        {"ratings": "array<struct<value string, count string>>"}, _star_ratings
    ),
}

# Page-level columns of a reviews response.
REVIEW_PAGE = {
    "body_product_id": _LINKED_PRODUCT,
    "review_total": FieldExtractor(
        {"paging": "struct<size string>"}, lambda paging: as_int(paging["size"])
    ),
}

# Columns of each element in the `value` array of a reviews response.
REVIEW = {
    "author": _text_field("name"),
    "rating": _typed_field("rating", as_double),
    "review_text": _text_field("description"),
    "review_date": _text_field("reviewDate"),
    "pros": FieldExtractor({"positives": "array<string>"}),
    "cons": FieldExtractor({"negatives": "array<string>"}),
    "like_count": _typed_field("likeCount", as_int),
    "is_translated": _typed_field("isTranslated", as_boolean),
    "product_name": _text_field("commodityName"),
}


def pick(extracts: FieldExtractors, columns: Iterable[str]) -> FieldExtractors:
    """Return the extractors for the given columns."""
    return {name: extracts[name] for name in columns}


def parse(responses: DataFrame, extracts: FieldExtractors) -> DataFrame:
    """Parse the JSON string in `body` into a struct of the required fields, dropping rows without valid JSON."""
    return responses.withColumn(
        "body", F.explode(parse_document(F.col("body"), *_field_ddls(extracts)))
    )


def parse_details(responses: DataFrame, extracts: FieldExtractors) -> DataFrame:
    """Like `parse`, but set `body` to the nested `data` object, which is null for withdrawn products."""
    return parse(
        responses, {"data": FieldExtractor({"data": _struct_ddl(extracts)})}
    ).withColumn("body", F.col("body.data"))


def parse_reviews(
    pages: DataFrame,
    extracts: FieldExtractors,
    page_extracts: FieldExtractors | None = None,
) -> DataFrame:
    """Parse and explode pages into one row per review, with a 1-based `review_no` and the `page_extracts` columns."""
    page_level_extracts = {
        **(page_extracts or {}),
        "_reviews": FieldExtractor({"value": f"array<{_struct_ddl(extracts)}>"}),
    }
    return (
        unpack(parse(pages, page_level_extracts), page_level_extracts)
        .selectExpr("* EXCEPT (_reviews)", "posexplode(_reviews) AS (review_no, body)")
        .withColumn("review_no", F.expr("review_no + 1"))
    )


def unpack(parsed: DataFrame, extracts: FieldExtractors) -> DataFrame:
    """Replace the `body` struct with the typed columns extracted from it."""
    columns = (column(extractor).alias(name) for name, extractor in extracts.items())
    return parsed.select(F.expr("* EXCEPT (body)"), *columns)


def unpack_latest(
    parsed: DataFrame,
    extracts: FieldExtractors,
    key_columns: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Unpack the latest row per key. Deduplicating first avoids casts and array processing on superseded rows."""
    pre_shuffle_columns = {
        name: column(extractor)
        for name, extractor in extracts.items()
        if extractor.is_excerpt
    }
    deferred_extracts = {
        name: extractor
        for name, extractor in extracts.items()
        if not extractor.is_excerpt
    }
    pruned = parsed.withColumns(
        {
            **pre_shuffle_columns,
            "body": F.struct(
                *(f"body.{field}" for field in _field_types(deferred_extracts))
            ),
        }
    )
    return unpack(get_latest_per_key(pruned, key_columns, order_by), deferred_extracts)


def column(extractor: FieldExtractor) -> Column:
    """Build the expression that extracts a typed column from the `body` struct."""
    return extractor.read(*(F.col(f"body.{field}") for field in extractor.fields))


def _field_types(extracts: FieldExtractors) -> dict[str, str]:
    return {
        field: data_type
        for extractor in extracts.values()
        for field, data_type in extractor.fields.items()
    }


def _field_ddls(extracts: FieldExtractors) -> list[str]:
    return [
        f"{field} {data_type}" for field, data_type in _field_types(extracts).items()
    ]


def _struct_ddl(extracts: FieldExtractors) -> str:
    return f"struct<{', '.join(_field_ddls(extracts))}>"
