"""Generate a small crawl dataset in which nearly every row is an edge case.

All data is synthetic, including the tokens and the deliberately malformed JSON and XML.
"""

import json
import random
from datetime import datetime

from tests.support import make_attempt, day, make_response

HOT_PRODUCT = 2**40
PRODUCTS = [HOT_PRODUCT] * 30 + list(range(1, 61))

TEXTS = [
    None,
    "",
    " ",
    "NA",
    "a",
    "A",
    "b",
    " b ",
    "ž",
    "😀",
    "￮",
    'say "x", y\\',
    "one\r\ntwo\tthree",
    "x\xa0y",
    17,
]
DOUBLES = [
    None,
    0,
    -3,
    2,
    3.0,
    4,
    4.5,
    "4.5",
    5,
    1e2,
    "1E1",
    "n/a",
    "",
    " 5",
    "5\n",
    "05",
    "NaN",
    "1 299,-",
    True,
]
INTS = [
    None,
    0,
    1,
    7,
    -2,
    "12",
    "007",
    150,
    5.0,
    2.5,
    2**31 - 1,
    -(2**31),
    2**31,
    "50+",
    "",
    "+3",
]
BOOLEANS = [None, True, False, "true", "false", "True", "unknown", "", 1]
DATES = [
    None,
    "",
    "last week",
    "2024-02-30T00:00:00Z",
    "2024-03-01T00:30:00+02:00",
    "2024-02-29T23:59:59.5Z",
]
MALFORMED_BODIES = [
    None,
    "",
    " \n",
    "null",
    "[1]",
    '"text"',
    "{}",
    '{"a": 1} x',
    "{}{}",
    "{'a': 1}",
    '{"data": {',
    "<html>",
]
STATUSES = [200] * 12 + [None, 203, 429]
DAYS = [0, 0, 30.99999, 31, 31, 89.99999, 90, 90, 101.3, 119]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _CrawlGenerator(seed)
    return {
        "bronze_raw_responses": [generator.bronze_row(3 * i) for i in range(1, 900)],
        "url_queue": [generator.queue_row(url) for url in generator.urls[:-15]],
        "sitemap_documents": [generator.sitemap(i) for i in range(24)],
        "crawl_sessions": [generator.session(i) for i in range(1, 5)],
        "fetch_attempts": generator.log(300),
        "product_detail_lines": generator.dump("productDetail"),
        "review_stats_lines": generator.dump("reviewStats"),
        "review_page_lines": generator.dump("reviews"),
    }


class _CrawlGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.urls = [
            f"https://shop.example/item-d{product_id}.htm"
            for product_id in sorted(set(PRODUCTS))
        ]
        self.urls += [
            f"https://shop.example/offer.htm?n={i}&dq=00{HOT_PRODUCT}"
            for i in range(10)
        ]
        self.urls += [
            f"https://shop.example/x-d{'9' * 25}.htm?dq=5",
            "HTTPS://SHOP.EXAMPLE/X-D5.HTM",
            "ž",
            "😀",
        ]
        self.random.shuffle(self.urls)

    def some(self, factory, max_size: int = 4):
        """Return a nullable list of up to `max_size` values from `factory`. It may be empty or contain nulls."""
        items = [
            factory() if self.random.random() > 0.08 else None
            for _ in range(self.random.randint(0, max_size))
        ]
        return self.pick([items] * 9 + [None])

    def fields(self, **pools) -> dict:
        return {
            name: self.pick(pool)
            for name, pool in pools.items()
            if self.random.random() > 0.05
        }

    def product_id(self):
        return self.pick([*PRODUCTS, *range(100, 160), None, "5", "x", 2**63])

    def detail(self, product_id: int) -> dict:
        text_fields = "name code catalog_number spec warranty avail eshop categoryName gaCategory".split()
        data = self.fields(
            id=[product_id] * 5 + [self.product_id()],
            gaPrice=[10, 10, 10.5, 99, "250", 1e6, 0.001] * 6 + DOUBLES,
            is_in_stock=BOOLEANS,
            **dict.fromkeys(("cpriceNoCurrency", "rating"), DOUBLES),
            **dict.fromkeys(
                (
                    "sales",
                    "ratingCount",
                    "producerId",
                    "categoryId",
                    "discussionPostCount",
                ),
                INTS,
            ),
            **dict.fromkeys(
                text_fields, [*TEXTS, " 2 Years", "24 months", "1000 months"]
            ),
        )
        data["breadcrumb"] = self.some(
            lambda: {"category": self.fields(name=["a"] * 6 + ["A", "", None])}, 7
        )
        data["parameterGroups"] = self.some(
            lambda: {"params": self.some(self.parameter)}
        )
        data["related_commodity"] = self.some(
            lambda: {"id": self.product_id(), **self.fields(price=DOUBLES)}
        )
        data["variantGroups"] = self.some(
            lambda: {"variants": self.some(lambda: {"id": self.product_id()}, 1)}, 2
        )
        data["imgs"] = self.some(lambda: self.fields(url=TEXTS))
        data[self.pick(["priceInfo", "priceInfoV2", "other"])] = self.fields(
            vatRate=DOUBLES, instalments=BOOLEANS
        )
        return self.pick(
            [{"data": data}] * 20 + [{"data": None}, {"data": "gone"}, {"err": "1"}]
        )

    def parameter(self) -> dict:
        return {
            "name": self.pick(TEXTS[:6]),
            "values": self.some(lambda: self.fields(desc=TEXTS), 2),
        }

    def link(self, product_id: int) -> dict | None:
        hrefs = [f"/commodities/{product_id}/x"] * 6 + [
            "/commodities/7",
            f"/commodities/{'9' * 20}/",
            None,
        ]
        return self.pick(
            [{"href": self.pick([*hrefs, "/commodities/x/commodities/08/"])}] * 9
            + [None]
        )

    def stats(self, product_id: int) -> dict:
        return {
            "self": self.link(product_id),
            "ratings": self.some(
                lambda: self.fields(value=[0, 1, 2, "3", 4, 5, 5, 6, None], count=INTS),
                7,
            ),
            "complaint": self.pick(
                [None, self.fields(rate=DOUBLES, description=TEXTS)]
            ),
            **self.fields(
                name=TEXTS, purchaseCountFormatted=TEXTS, showPurchaseCount=BOOLEANS
            ),
            **self.fields(
                ratingAverage=DOUBLES,
                recommendationRate=DOUBLES,
                ratingCount=INTS,
                reviewCount=INTS,
            ),
        }

    def review(self) -> dict:
        texts = [
            *TEXTS,
            "Good, GOOD;good2go",
            " Žluťoučký \x0b\f kůň\n",
            "bad\xa0and bad",
        ]
        return {
            **self.fields(
                name=TEXTS[:8],
                reviewDate=DATES,
                commodityName=TEXTS[:5],
                description=texts,
            ),
            **self.fields(rating=DOUBLES, likeCount=INTS, isTranslated=BOOLEANS),
            "positives": self.some(lambda: self.pick(texts)),
            "negatives": self.some(lambda: self.pick(texts)),
        }

    def page(self, product_id: int) -> dict:
        paging = self.fields(size=[None, -1, 0, 100, 101, "250", 2.5, 100_050])
        return {
            "self": self.link(product_id),
            "paging": paging,
            "value": self.some(self.review, 5),
        }

    def body(self, endpoint: str, product_id: int) -> str | None:
        if self.random.random() < 0.12:
            return self.pick(MALFORMED_BODIES)
        payload = {"productDetail": self.detail, "reviewStats": self.stats}.get(
            endpoint, self.page
        )(product_id)
        return json.dumps(
            payload,
            ensure_ascii=self.pick([True, False]),
            indent=self.pick([None, None, 1]),
        )

    def bronze_row(self, response_id: int) -> dict:
        product_id = self.pick(PRODUCTS)
        endpoint = self.pick(
            ["productDetail", "reviewStats", "reviews"] * 9 + ["Reviews", "a/b=c"]
        )
        return make_response(
            response_id,
            product_id,
            endpoint,
            self.body(endpoint, product_id),
            self.pick(DAYS),
            http_status=self.pick(STATUSES),
            request_params=self.pick(
                ["{}", '{"offset": 0}', '{"offset": "100"}', '{"offset": 1.5}', "{"]
            ),
            batch_id=self.pick([None, "20260101T000000Z", "20260102T000000Z"]),
        )

    def queue_row(self, url: str) -> dict:
        return {
            "url": url,
            "processed": self.pick([False, False, False, True, None]),
            "created_at": self.pick(
                [None, datetime(2026, 1, 1), datetime(2026, 3, 8, 2, 30)]
            ),
            "commodity_id": self.pick(
                [None, 999, self.pick(PRODUCTS), self.pick(PRODUCTS)]
            ),
        }

    def sitemap(self, sitemap_no: int) -> dict:
        root, child = self.pick(
            [("urlset", "url")] * 4
            + [("sitemapindex", "sitemap")] * 4
            + [("feed", "url")]
        )
        urls = [f"map-{i}.xml" for i in range(26)] if child == "sitemap" else self.urls
        locs = [
            self.pick([*urls, "", "a&amp;amp;b", "map-1.xml"])
            for _ in range(self.random.randint(0, 9))
        ]
        entries = "".join(
            f"<{child}><loc>\n {loc}\t</loc><image:loc>i</image:loc></{child}>"
            for loc in locs
        )
        content = f'<?xml version="1.0"?>\n<{root} xmlns="x"><loc>stray</loc>{entries}</{root}>'
        return {
            "sitemap_url": f"map-{sitemap_no}.xml",
            "is_entry": sitemap_no % 4 == 0,
            "fetched_at": day(sitemap_no),
            "content": self.pick(
                [content] * 9 + [content[: len(content) * 2 // 3], "", None]
            ),
        }

    def session(self, session_id: int) -> dict:
        pages = [
            None,
            "UCIK=u_x ucik=u_ pgrik=p_1A",
            "ucik=u_a_1&ucik=u_b pgrik=p_z",
            "",
        ]
        return {
            "session_id": session_id,
            "started_at": day(66.1 + session_id / 7),
            "home_html": pages[session_id % 4],
        }

    def log(self, n_attempts: int) -> list[dict]:
        attempts = []
        for i in range(n_attempts):
            product_id = self.pick(PRODUCTS)
            endpoint = self.pick(["productDetail", "reviewStats", "reviews", "reviews"])
            body = self.body(endpoint, product_id)
            attempts.append(
                make_attempt(
                    2**35 + 2 * i,
                    self.random.randint(1, 5),
                    self.pick(self.urls[:25] + self.urls[-3:]),
                    endpoint,
                    body
                    and self.pick(["", " \r\n", "\x0b"])
                    + body
                    + self.pick(["", "\t\n"]),
                    commodity_id=product_id,
                    page_offset=self.pick([None, 0, 100]),
                    attempt_no=self.pick([1, 1, 2]),
                    http_status=self.pick(STATUSES),
                    fetched_at=day(self.pick([100, 119, 125, 125.5])),
                )
            )
        return attempts + self.random.choices(attempts, k=n_attempts // 3)

    def dump(self, endpoint: str) -> list[dict]:
        lines = [
            {"line_no": 5 * i, "line": self.body(endpoint, self.pick(PRODUCTS))}
            for i in range(150)
        ]
        return self.random.sample(lines, len(lines))
