"""Parse sitemap XML with regular expressions.

Sitemaps can be truncated or contain an unescaped `&` in their URLs. Spark's XML functions reject the entire
document in these cases, whereas regular expressions recover every complete URL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflake.functions.text import strip_space

# The root elements of the sitemap protocol.
URLSET = "urlset"
SITEMAP_INDEX = "sitemapindex"

# Predefined XML entities.
_ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}

_CDATA = r"<!\[CDATA\[.*?(?:\]\]>|\z)"
_COMMENT_OR_INSTRUCTION = r"<!--.*?(?:-->|\z)|<\?.*?(?:\?>|\z)"
_ROOT = rf"\A[^<]*+(?:<[!?][^<]*+)*+<({URLSET}|{SITEMAP_INDEX})(?:[\s>]|/>)"
_END_OF_ROOT = rf"<(?:/(?:{URLSET}|{SITEMAP_INDEX})\s*+|(?:{URLSET}|{SITEMAP_INDEX})(?:\s[^<>]*)?/)>"
_REST_OF_OPENING_TAG = r"(?:\s[^<>]*+)?(?<!/)>"
_LOC = rf"(?s)<loc{_REST_OF_OPENING_TAG}((?:[^<]++|{_CDATA})*+)</loc\s*>"
_TEXT_TOKEN = rf"(?s){_CDATA}|&#?\w+;|[^&<]+|."


def strip_comments(xml: Column) -> Column:
    """Remove comments and processing instructions. Apply this before the other functions in this module."""
    stripped = F.regexp_replace(
        xml, rf"(?s)(?=<[!?])(?:({_CDATA})|{_COMMENT_OR_INSTRUCTION})", "$1"
    )
    # Most documents can skip the replacement: they only have the XML declaration, which is harmless.
    return F.when(xml.rlike(r"<[!?](?!xml\s)"), stripped).otherwise(xml)


def sitemap_kind(xml: Column) -> Column:
    """Return the root element name if it is `urlset` or `sitemapindex`, otherwise ''."""
    return F.regexp_extract(xml, _ROOT, 1)


def is_root_closed(xml: Column) -> Column:
    """Check whether a sitemap's root element is closed. An unclosed root indicates a truncated download."""
    return xml.rlike(_END_OF_ROOT)


def sitemap_locs(xml: Column, kind: Column) -> Column:
    """Return a sitemap's non-empty URLs in order, decoded and trimmed, or null if it is not a sitemap."""
    root = F.get(F.split(xml, _END_OF_ROOT, 2), 0)
    entries = F.when(kind == URLSET, _extract_tag_contents(root, "url")).when(
        kind == SITEMAP_INDEX, _extract_tag_contents(root, "sitemap")
    )
    # The separator prevents an unclosed <loc> from matching the closing tag in the next entry.
    raw_urls = F.regexp_extract_all(F.array_join(entries, "<>"), F.lit(_LOC), 1)
    return F.array_remove(
        F.transform(F.transform(raw_urls, decode_text), strip_space), ""
    )


def decode_text(text: Column) -> Column:
    """Decode entities, numeric character references and CDATA sections, each once. An unescaped `&` is preserved."""
    tokens = F.regexp_extract_all(text, F.lit(_TEXT_TOKEN), 0)
    is_plain = ~text.contains("&") & ~text.contains("<")
    return F.when(is_plain, text).otherwise(
        F.array_join(F.transform(tokens, _decode_token), "")
    )


def _extract_tag_contents(xml: Column, tag: str) -> Column:
    """Extract the contents of each `tag` element. The last element may be truncated."""
    return F.regexp_extract_all(
        xml, F.lit(rf"<{tag}{_REST_OF_OPENING_TAG}((?:[^<]++|<(?!/{tag}\s*>))*+)"), 1
    )


def _decode_token(piece: Column) -> Column:
    entities = F.create_map(
        *(F.lit(item) for entity in _ENTITIES.items() for item in entity)
    )
    return (
        F.when(
            piece.startswith("<![CDATA["),
            F.regexp_extract(piece, r"(?s)<!\[CDATA\[(.*)\]\]>", 1),
        )
        .when(piece.startswith("&#"), F.coalesce(_decode_char_reference(piece), piece))
        .otherwise(F.coalesce(F.try_element_at(entities, piece), piece))
    )


def _decode_char_reference(reference: Column) -> Column:
    """Decode a character reference such as `&#233;` or `&#xE9;`, or return null for an invalid code point."""
    code_point = F.coalesce(
        F.regexp_extract(reference, r"&#0*([0-9]{1,7});", 1).try_cast("int"),
        F.conv(
            F.regexp_extract(reference, r"&#x0*([0-9A-Fa-f]{1,6});", 1), 16, 10
        ).try_cast("int"),
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return F.when(
        is_valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    )
