"""Brute-force reference implementations of the number, name, HTML and CSV rules, using the standard library."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from voltmart.functions.text import NULL_MARKERS
from voltmart.schemas import LISTING_COLUMNS

LABEL_PATTERNS = (
    r"Range\*?",
    r"Efficiency\*?",
    "Weight",
    r"0-62\*?",
    "1-Stop Range",
    r"Battery\*?",
    r"Rapidcharge\*?",
    "Towing",
    "Boot Space",
    r"Price/range\*?",
)


def parse_integer(text: str | None, strip_pattern: str) -> int | None:
    cleaned = re.sub(strip_pattern, "", text or "")
    if not re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", cleaned):
        return None
    number = int("0" + cleaned.partition(".")[0])
    return number if number < 2**31 else None


def price_of(text: str | None) -> int | None:
    return parse_integer(text, "[£, *]")


def range_of(text: str | None) -> int | None:
    return parse_integer(text, "[^0-9.]")


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@dataclass(eq=False)
class Node:
    """An HTML element. A node with an empty tag is a falsy "not found" sentinel."""

    tag: str = ""
    attributes: dict = field(default_factory=dict)
    content: list = field(default_factory=list)

    def __bool__(self) -> bool:
        return bool(self.tag)

    @property
    def classes(self) -> set[str]:
        return set((self.attributes.get("class") or "").split())

    @property
    def tooltip(self) -> str:
        return self.attributes.get("data-tooltip") or ""

    @property
    def text(self) -> str:
        return "".join(
            part.strip() if isinstance(part, str) else part.text
            for part in self.content
        )

    @property
    def children(self) -> list["Node"]:
        return [part for part in self.content if isinstance(part, Node)]

    def all(
        self, tag: str | None = None, css_class: str | None = None
    ) -> Iterator["Node"]:
        for child in self.children:
            if tag in (None, child.tag) and (
                css_class is None or css_class in child.classes
            ):
                yield child
            yield from child.all(tag, css_class)

    def first(self, tag: str | None = None, css_class: str | None = None) -> "Node":
        return next(self.all(tag, css_class), Node())


class _TreeParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("page")]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs))
        self.open[-1].content.append(node)
        if tag not in ("br", "hr", "img", "input", "link", "meta", "wbr"):
            self.open.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.open) if node.tag == tag]
        if depths:
            del self.open[depths[-1] :]
        self._end_text()

    def handle_data(self, data):
        content = (
            [] if self.open[-1].tag in ("script", "style") else self.open[-1].content
        )
        content.append(
            content.pop() + data if content and isinstance(content[-1], str) else data
        )

    def _end_text(self, *_):
        self.open[-1].content.append("")

    handle_comment = handle_decl = handle_pi = _end_text


def fetch_failed(page: dict) -> bool:
    return page["http_status"] is None or page["http_status"] >= 400


def parse_page_items(page: dict) -> list[Node]:
    parser = _TreeParser()
    parser.feed("" if fetch_failed(page) else page["html"] or "")
    parser.close()
    return list(parser.open[0].all("div", "list-item"))


def get_linked_items(page: dict) -> list[tuple[int, Node]]:
    return [
        (item_no, item)
        for item_no, item in enumerate(parse_page_items(page), 1)
        if item.first("a")
    ]


def extract_item_blocks(item: Node) -> list[dict]:
    blocks = []
    for block_no, block in enumerate(item.first("div", "specs").children, 1):
        if label := block.first("span", "label"):
            values = (
                span.text
                for span in block.all("span")
                if span is not label and "hidden" not in span.classes
            )
            fields = (
                name
                for name, regex in zip(LISTING_COLUMNS[6:], LABEL_PATTERNS)
                if re.fullmatch(regex, label.text)
            )
            value = next(filter(None, values), None)
            field_name = next(fields, None)
            blocks.append(
                {
                    "block_no": block_no,
                    "label": label.text,
                    "spec_value": value,
                    "field_name": field_name,
                }
            )
    return blocks


def parse_item_listing(item: Node) -> dict:
    link = item.first("a", "title") or item.first("a")
    names = (
        span.text for span in link.all("span") if not span.classes & {"model", "hidden"}
    )
    icon_rows = [
        row
        for container in [*item.all(None, "icons"), item]
        for row in container.all(None, "icons-row-1")
    ]
    tooltips = (
        icon.tooltip
        for row in icon_rows[:1]
        for icon in row.all()
        if "data-tooltip" in icon.attributes
    )
    segment = next(
        (node for node in item.all() if "Market Segment" in node.tooltip), Node()
    )
    price = item.first("div", "price_buy").text
    fields = {
        "company": next(filter(None, names), None),
        "model": link.first("span", "model").text,
        "drivetrain": next(tooltips, "").strip(),
        "class": segment.text or segment.tooltip.rpartition(":")[2].strip(),
        "seat": item.first(None, "tooltip-wrapper").text,
        "price_raw": price if price[:1] == "£" else None,
        **{
            block["field_name"]: block["spec_value"]
            for block in extract_item_blocks(item)
        },
    }
    return {name: fields.get(name) or None for name in LISTING_COLUMNS}


def parse_listings(pages: list[dict]) -> list[dict]:
    return [
        {"page_id": page["page_id"], "item_no": item_no, **parse_item_listing(item)}
        for page in pages
        for item_no, item in get_linked_items(page)
    ]


def split_csv(text: str) -> tuple[list[list[str]], bool]:
    """Parse CSV character by character, returning the non-empty records and whether a quote is unterminated."""
    records, state = [], "line start"
    for char in text:
        if state != "quoted" and char in "\r\n":
            state = "line start"
            continue
        if state == "line start":
            records.append([""])
            state = "field start"
        if char == '"' and state in ("field start", "quoted"):
            state = "quoted" if state == "field start" else "just closed"
        elif char == "," and state != "quoted":
            records[-1].append("")
            state = "field start"
        else:
            records[-1][-1] += char
            state = (
                "quoted"
                if state == "quoted" or (state, char) == ("just closed", '"')
                else "plain"
            )
    return records, state == "quoted"


@dataclass
class CsvFile:
    file_id: int
    header: list[str]
    records: list[list[str]]
    open_quote: bool

    @classmethod
    def read(cls, file: dict) -> "CsvFile":
        records, open_quote = split_csv(
            (file["csv_text"] or "").removeprefix("\N{BYTE ORDER MARK}")
        )
        return cls(
            file["file_id"], records[0] if records else [], records[1:], open_quote
        )

    @property
    def missing(self) -> list[str]:
        return [name for name in LISTING_COLUMNS if name not in self.header]

    @property
    def broken_rows(self) -> set[int]:
        too_wide = {
            row_no
            for row_no, record in enumerate(self.records, 1)
            if len(record) > len(self.header)
        }
        return too_wide | (
            {len(self.records)} if self.open_quote and self.records else set()
        )

    @property
    def status(self) -> str:
        if self.missing:
            return "missing_columns" if self.header else "empty"
        return "malformed" if self.broken_rows or self.open_quote else "ok"

    def rows(self) -> Iterator[dict]:
        for row_no, record in enumerate(self.records, 1):
            fields = dict(reversed(list(zip(self.header, record))))
            yield {"file_id": self.file_id, "row_no": row_no} | {
                n: fields.get(n) or None for n in LISTING_COLUMNS
            }


def clean_listing(row: dict) -> dict:
    def clean_value(value: str | None) -> str | None:
        return None if value is None or value in NULL_MARKERS else value.strip() or None

    return row | {name: clean_value(row[name]) for name in LISTING_COLUMNS}


def build_bronze_records(files: list[dict]) -> list[dict]:
    valid_files = sorted(
        (file for file in map(CsvFile.read, files) if file.status == "ok"),
        key=lambda file: file.file_id,
    )
    return [clean_listing(row) for file in valid_files for row in file.rows()]


def join_on_model(bronze: list[dict]) -> list[tuple[dict, dict]]:
    vehicles = [row for row in bronze if row["company"] and row["model"]]
    return [
        (vehicle, row)
        for vehicle in vehicles
        for row in bronze
        if row["model"] == vehicle["model"]
    ]
