"""Tests for sitemap parsing and traversal. All documents are synthetic, and some are intentionally malformed."""

from xml.etree import ElementTree

from shelflake.operators import sitemaps
from shelflake.plans import discovery
from tests.support import make_df, collect_sorted_rows, sitemap, write_tables

WELL_FORMED = [
    '<?xml version="1.0"?><!DOCTYPE urlset><urlset xmlns="x"><url ><loc>\n a&amp;amp;b </loc ></url></urlset>',
    "<urlset><url><loc>&#382;&#x1F44D;&lt;&apos;</loc></url><url><loc/></url><url/><url><loc> </loc></url></urlset>",
    "<!-- <feed> --><urlset><!-- <url><loc>no</loc></url> --><url><loc>a<!-- x -->b</loc></url></urlset>",
    "<urlset><url><loc><![CDATA[a&amp;<b>]]>&amp;c</loc></url><?skip <url><loc>no</loc></url>?></urlset>",
    '<urlset xmlns:image="y"><loc>stray</loc><url><image:loc>no</image:loc><loc>a</loc><loc>a</loc></url></urlset>',
    "<sitemapindex><url><loc>no</loc></url><sitemap><lastmod/><loc>b.xml</loc></sitemap></sitemapindex>",
]


def parse_locs(spark, contents: list) -> list:
    return (
        sitemaps.parse(make_df(spark, content=contents)).toArrow()["locs"].to_pylist()
    )


def test_well_formed_documents_match_elementtree(spark):
    def parse_with_elementtree(content: str) -> list[str]:
        root = ElementTree.fromstring(content)
        namespace = root.tag[: root.tag.find("}") + 1]
        root_name = root.tag.rpartition("}")[2]
        elements = root.findall(
            f"{namespace}{'url' if root_name == 'urlset' else 'sitemap'}/{namespace}loc"
        )
        return [loc for element in elements if (loc := (element.text or "").strip())]

    assert parse_locs(spark, WELL_FORMED) == list(
        map(parse_with_elementtree, WELL_FORMED)
    )


def test_extracts_complete_urls_from_malformed_documents(spark):
    expected_by_content = {
        "<urlset><url><loc>a?x=1&y=2&nope;&#0;</loc></url></urlset>": [
            "a?x=1&y=2&nope;&#0;"
        ],
        "<urlset><url><loc>a</loc></url><url><loc>b</loc><lastm": ["a", "b"],
        "<urlset><url><loc>a</loc></url><url><loc>b</lo": ["a"],
        "<urlset><url><loc>open</url><url>b</loc></url>": [],
        "<urlset><url><loc>a</loc></url></urlset ><url><loc>outside</loc></url>": ["a"],
        "<urlset/><url><loc>outside</loc></url>": [],
        "<html><urlset><url><loc>a</loc></url></urlset></html>": None,
        "<URLSET><url><loc>a</loc></url></URLSET>": None,
        "": None,
        None: None,
    }
    assert parse_locs(spark, list(expected_by_content)) == list(
        expected_by_content.values()
    )


def test_parses_large_documents_without_truncation(spark):
    urls = [f"https://shop.example/{i}" for i in range(50_000)]
    content = sitemap("big.xml", "urlset", *urls)["content"]
    assert parse_locs(spark, [content, content.replace("</url>", "")]) == [urls, urls]


def test_traversal_handles_deep_chains_and_cycles(spark, tmp_path):
    chain = [
        sitemap(f"{n}.xml", "sitemapindex", f"{n + 1}.xml", "0.xml", is_entry=n == 0)
        for n in range(12)
    ]
    leaves = [
        sitemap("12.xml", "urlset", "far", "near", "far"),
        sitemap("short", "urlset", "near", is_entry=True),
    ]
    source_dir = write_tables(
        tmp_path,
        sitemap_documents=[*chain, *leaves, sitemap("lost.xml", "urlset", "unreached")],
    )
    assert collect_sorted_rows(discovery.sitemap_full_depth(spark, source_dir)) == [
        ("far", 12, 1),
        ("near", 0, 2),
    ]
