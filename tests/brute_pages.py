"""Reference implementations that parse each stored page into a tree with the standard library's HTML parser."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser


@dataclass
class Element:
    tag: str = ""
    attributes: dict = field(default_factory=dict)
    content: list = field(default_factory=list)

    def children(self, *tags: str) -> list["Element"]:
        return [
            node
            for node in self.content
            if isinstance(node, Element) and (not tags or node.tag in tags)
        ]

    def descendants(
        self, tag: str | None = None, **attributes: str
    ) -> Iterator["Element"]:
        for child in self.children():
            matches_attributes = all(
                value in child.attributes.get(name.rstrip("_"), "").split()
                for name, value in attributes.items()
            )
            if tag in (None, child.tag) and matches_attributes:
                yield child
            yield from child.descendants(tag, **attributes)

    def nth(self, index: int, tag: str | None = None, **attributes: str) -> "Element":
        return next(iter(list(self.descendants(tag, **attributes))[index:]), Element())

    def raw_text(self) -> str:
        return "".join(
            node if isinstance(node, str) else node.raw_text() for node in self.content
        )

    def text(self) -> str | None:
        return " ".join(self.raw_text().split()) or None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element()]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(attrs))
        self.open[-1].content.append(element)
        if tag not in ("br", "img"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if tag in [element.tag for element in self.open]:
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag != "script":
            self.open[-1].content.append(data)


def _latest(pages: list[dict], *kinds: str) -> Iterator[tuple[dict, Element]]:
    for page in {
        page["url"]: page for page in sorted(pages, key=lambda page: page["page_id"])
    }.values():
        if page["kind"] in kinds:
            builder = _TreeBuilder()
            builder.feed(page["html"] or "")
            builder.close()
            yield page, builder.open[0]


def parse_listing_rows(pages: list[dict]) -> list[dict]:
    return [
        {
            "page_id": page["page_id"],
            "pos": pos,
            "title": anchor.nth(0, class_="title").text(),
            "link": anchor.attributes.get("href"),
            "release_text": anchor.nth(0, class_="search_released").text(),
        }
        for page, tree in _latest(pages, "listing")
        for pos, anchor in enumerate(
            tree.nth(0, id="search_resultsRows").descendants("a"), start=1
        )
    ]


def parse_page_facts(pages: list[dict]) -> Iterator[dict]:
    labels = {
        "title": "Title",
        "genres": "Genre",
        "developer": "Developer",
        "publisher": "Publisher",
        "franchise": "Franchise",
    }
    for page, tree in _latest(pages, "game"):
        details_text = tree.nth(0, id="genresAndManufacturer").text() or ""
        tokens = re.split(f"({'|'.join(labels.values())}|Release Date):", details_text)
        value_by_label = dict(reversed(list(zip(tokens[1::2], tokens[2::2]))))
        review_summaries = [
            row.nth(2, "span").text()
            for row in tree.nth(0, id="userReviews").children("div")[:2]
        ]
        summary = next(filter(None, reversed(review_summaries)), "")
        positive_pct = re.search(r"(\d+(\.\d+)?)%", summary)
        total = re.search(r"the ([\d,]+) user", summary)
        positive_pct = positive_pct and float(positive_pct[1])
        total = total and float(total[1].replace(",", ""))
        has_ratings = positive_pct is not None and total is not None
        yield {
            "page_id": page["page_id"],
            "url": page["url"],
            **{
                name: value_by_label.get(label, "").strip() or None
                for name, label in labels.items()
            },
            "tot_ratings": total,
            "pos_ratings": total * positive_pct / 100 if has_ratings else None,
            "neg_ratings": total - total * positive_pct / 100 if has_ratings else None,
            "pos_ratings_perc": positive_pct,
        }


def parse_revenue_amounts(pages: list[dict]) -> Iterator[dict]:
    for page, tree in _latest(pages, "revenue"):
        paragraph = tree.nth(0, "section").nth(13, "p")
        text = Element(
            content=[node for node in paragraph.content if isinstance(node, str)]
        ).text()
        amount_str = re.sub("[~,$]|: |million", "", text or "").strip()
        revenue = None
        if re.fullmatch(r"[0-9]+(\.[0-9]+)?", amount_str):
            amount = (
                Decimal(amount_str) * (10**6 if "million" in text else 1)
            ).quantize(Decimal("0.01"), ROUND_HALF_UP)
            revenue = amount if amount < 10**18 else None
        yield {
            "page_id": page["page_id"],
            "url": page["url"],
            "amount_text": text,
            "revenue": revenue,
        }


def store_catalog(pages: list[dict]) -> Iterator[dict]:
    facts_by_url = {
        row.pop("url"): row for row in parse_page_facts(pages) if row["title"]
    }
    revenue_by_url = {
        row["url"]: row["revenue"] for row in parse_revenue_amounts(pages)
    }
    for listing in parse_listing_rows(pages):
        if listing["link"] in facts_by_url:
            slug = (
                (listing["title"] or "")
                .lower()
                .translate({8482: "tm", 174: "r", 32: "-", 58: None, 63: None})
            )
            slug = re.sub("[!']", "", slug.replace("---", "-"))
            stats_url = listing["title"] and f"https://stats.example/game/{slug}/"
            yield {
                **facts_by_url[listing["link"]],
                "page_id": listing["page_id"],
                "pos": listing["pos"],
                "title1": listing["title"],
                "link": listing["link"],
                "link_gamestat": stats_url,
                "revenue": revenue_by_url.get(stats_url),
            }


def studio_list(pages: list[dict]) -> Iterator[dict]:
    headers = {
        "developer_name": "Developer",
        "city": "City",
        "administrative_division": "Division",
        "country": "Country",
        "established_since": "Founded",
        "notable_games": "Games",
        "notes": "Notes",
    }
    for page, tree in _latest(pages, "commercial", "indie"):
        tables = tree.descendants("table", class_="wikitable")
        for table in [
            candidate
            for candidate in tables
            if candidate.nth(0, "th").text() == "Developer"
        ][:1]:
            header, *rows = [
                row
                for body in [table, *table.children("tbody")]
                for row in body.children("tr")
            ]
            for row_no, row in enumerate(rows, start=1):
                cells = row.children("td", "th")
                has_merged_cells = any(
                    {"colspan", "rowspan"} & cell.attributes.keys() for cell in cells
                )
                if (
                    len(cells) == len(header.children())
                    and not has_merged_cells
                    and not any(row.descendants("table"))
                ):
                    text_by_header = {
                        title.text(): cell.text()
                        for title, cell in zip(header.children(), cells)
                    }
                    record = {
                        name: text_by_header.get(title)
                        for name, title in headers.items()
                    }
                    yield {
                        "page_id": page["page_id"],
                        "row_no": row_no,
                        **record,
                        "developer_type": page["kind"],
                    }
