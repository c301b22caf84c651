"""Generators for small input tables with edge-case values and key skew (one key has a third of the rows).

All names, pages and corrupted files are synthetic test data.
"""

import csv
import io
from datetime import datetime, timedelta
from decimal import Decimal
from html import escape
from random import Random

from voltmart.schemas import SPEC_MEASURES, LISTING_COLUMNS

INT_MAX = 2**31 - 1
START = datetime(2025, 1, 6)
COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"

COMPANIES = [
    "Aura",
    " Aura ",
    "AURA",
    "Áura",
    f"A{COMBINING_ACUTE}ura",
    "Aur",
    "Auraa",
    "Uara",
    "Bolt, Ltd",
    "\tBolt, Ltd\xa0",
    "电车",
    "电动车",
    "\N{AUTOMOBILE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "#1",
    "N/A",
    COMBINING_ACUTE,
    "x" * 101,
    "",
    "  ",
    None,
]
MODELS = [
    "One",
    " One",
    "one",
    "One\t",
    'Two 21"',
    "Back\\slash",
    "Line\nbreak",
    "Line\r\nbreak",
    "Lone\rreturn",
    "null",
    "\N{HIGH VOLTAGE SIGN}" * 200,
    "é" * 201,
    "",
    " ",
    None,
    *(f"Type {number}" for number in range(25)),
]
DRIVETRAINS = [
    "All Wheel Drive",
    " Rear Wheel Drive",
    "Rare Wheel Drive",
    "Front Wheel Drive ",
    "all wheel drive",
    "4x4 ",
    "d" * 50,
    "d" * 51,
    "d" * 101,
    "",
    None,
]
CLASSES = [
    "A",
    "b",
    " C",
    "d ",
    "E",
    "F",
    "n",
    "S",
    "J",
    "SUV ",
    "\N{LATIN SMALL LETTER LONG S}",
    "",
    " ",
    None,
]
SEATS = [
    "5",
    " 7 ",
    "5.0",
    "4.5",
    "4.49",
    "-2.5",
    "+4",
    ".5",
    "5.",
    "5 seats",
    "1e1",
    "\t5",
    "2147483647.5",
    "",
    None,
]
PRICES = [
    "£45,995",
    "£45,995*",
    "£45,995.50",
    "£ 45 995",
    "\xa0£20,000\n",
    "£19,000",
    "£19,001",
    "£10,000",
    "£100,000",
    "£100,001",
    "£9,999.99",
    "£0",
    "£.5",
    "£489/mo",
    "£45,995 - £50,000",
    "-£5",
    "€40.000",
    "TBA",
    f"£{INT_MAX}",
    f"£{INT_MAX + 1}",
    "£",
    "N/A",
    " N/A ",
    "",
    None,
]
MEASUREMENTS = [
    "245 mi",
    "300 mi",
    "500 mi",
    "1 mi",
    "0 mi",
    "12 - 15 mi",
    "approx. 245 mi",
    "1,850.6 kg",
    "-5 kg",
    "10. kg",
    "7.9 sec",
    "99.994 sec",
    "99.995 sec",
    "57.555 kWh",
    "999.995",
    "7.9999999999",
    "1.2.3",
    ".",
    "-",
    "5e3",
    "007",
    "\N{FULLWIDTH DIGIT TWO}",
    "9" * 60,
    "0" * 45 + "7",
    "0." + "4" * 45,
    "NaN",
    "",
    " ",
    None,
]
VALUES_BY_COLUMN = dict.fromkeys(LISTING_COLUMNS, MEASUREMENTS) | {
    "company": COMPANIES,
    "model": MODELS,
    "drivetrain": DRIVETRAINS,
    "class": CLASSES,
    "seat": SEATS,
    "price_raw": PRICES,
}
LABELS = [
    "Range",
    "Range*",
    "Range**",
    "range",
    "Efficiency*",
    "Weight",
    "Weight*",
    "0-62",
    "1-Stop Range",
    "Battery",
    "Rapid<b>charge</b>",
    " Towing\n",
    "Boot&#32;Space",
    "Price/range*",
    "Colour",
    "",
]


def generate_listing(rng: Random) -> dict:
    row = {name: rng.choice(values) for name, values in VALUES_BY_COLUMN.items()}
    if rng.random() < 1 / 3:
        row |= {"company": "Aura", "model": "One"}
    elif rng.random() < 1 / 2:
        realistic_values = {
            "price_raw": rng.choice(PRICES[:9]),
            "range_raw": rng.choice(MEASUREMENTS[:4]),
        }
        row |= {"company": "Bolt, Ltd", **realistic_values}
    return row


def bronze_listings(rng: Random) -> list[dict]:
    rows = [generate_listing(rng) for _ in range(150)]
    rows += [rows[0]] * 40 + rng.choices(rows, k=15)
    rows += [
        {name: f" {value or ''} " for name, value in row.items()} for row in rows[:5]
    ]
    rows += [
        dict.fromkeys(LISTING_COLUMNS) | {name: "5"}
        for name in ("seat", "price_raw", "towing")
    ]
    ids = rng.sample(range(-50, 1000), len(rows) - 1) + [2**62]
    return [{**row, "id": row_id} for row, row_id in zip(rows, ids)]


def scraped_listings(rng: Random) -> list[dict]:
    delays = [
        timedelta(),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=40),
    ]
    offsets = [
        timedelta(),
        timedelta(microseconds=1),
        timedelta(hours=2, minutes=30),
        timedelta(microseconds=-1),
    ]
    rows = []
    for record_id in rng.sample(range(2000), 400):
        day = rng.choice([0, 1, 7, 21, 26, 35, 49, 54, 62, 83])
        scraped_at = START + timedelta(days=day) + rng.choice(offsets)
        timestamps = {
            "scraped_at": scraped_at,
            "received_at": scraped_at + rng.choice(delays),
        }
        rows.append({"record_id": record_id, **timestamps, **generate_listing(rng)})
    rows += rng.choices(rows, k=40) + [rows[1]] * 200
    return rng.sample(rows, len(rows))


def generate_star_schema(rng: Random) -> dict[str, list[dict]]:
    names = [
        "Aura",
        "Aura",
        " Aura",
        "AURA",
        f"A{COMBINING_ACUTE}ura",
        "Bolt, Ltd\t",
        "Bolt",
        "Boat",
        "电车",
        "",
        "Idle",
    ]
    manufacturers = [
        {"manufacturer_id": 30 - 2 * index, "manufacturer_name": name}
        for index, name in enumerate(names)
    ]
    vehicles = [
        {
            "vehicle_id": vehicle_id,
            "manufacturer_id": (
                30
                if vehicle_id % 3 == 0
                else rng.choice([*range(12, 31, 2), 999, None])
            ),
            "model_name": rng.choice(MODELS),
            "drivetrain": rng.choice(["AWD", "RWD", "4x4", "", None]),
            "class": (
                "mini"
                if vehicle_id % 2 == 0
                else rng.choice(["Mini", "large", "J", "", None])
            ),
            "seat": rng.choice([2, 5, 0, None]),
        }
        for vehicle_id in range(120)
    ]
    spec_values = dict.fromkeys(
        SPEC_MEASURES,
        [1, 3, 150, 160, 400, 500, 501, 2000, 0, -30, INT_MAX, -INT_MAX - 1, None],
    ) | {
        "price_gbp": [
            29471,
            26573,
            10000,
            40000,
            40000,
            100000,
            100001,
            1,
            0,
            -7,
            INT_MAX,
            None,
        ],
        "battery_kwh": [
            *map(
                Decimal,
                ["100.09", "100.13", "64.00", "0.01", "999.99", "0.00", "-1.25"],
            ),
            None,
        ],
        "zero_to_sixty_sec": [
            *map(Decimal, ["6.40", "3.20", "23.00", "0.01", "99.99", "0.00", "-2.00"]),
            None,
        ],
    }
    specs = [
        {"vehicle_id": rng.choice([0] * 55 + [*range(110), 5000, None])}
        | {name: rng.choice(values) for name, values in spec_values.items()}
        for _ in range(600)
    ]
    specs += rng.choices(specs, k=80)
    specs = [
        {**spec, "spec_id": spec_id}
        for spec, spec_id in zip(specs, rng.sample(range(5000), len(specs)))
    ]
    return {
        "manufacturers": manufacturers,
        "vehicles": vehicles,
        "vehicle_specs": specs,
    }


def csv_text(rng: Random) -> str | None:
    header = rng.sample(LISTING_COLUMNS, 16)
    header_variants = [
        header[1:],
        [*header, "note", "", "model"],
        [header[0].upper(), *header[1:]],
    ]
    header = rng.choice([header] * 4 + header_variants)
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    buffer.write(rng.choice(["", "", "\N{BYTE ORDER MARK}", line_end]))
    writer.writerow(header)
    for _ in range(rng.randrange(8)):
        row = generate_listing(rng)
        values = [row.get(name, "extra") for name in header]
        writer.writerow(
            rng.choice([values] * 20 + [values[:3], [""], [], [*values, ""]])
        )
    text = buffer.getvalue()
    return rng.choice(
        [text] * 8
        + [text.removesuffix(line_end)] * 3
        + [text + 'a,"open\n,b""', "", "\n", None]
    )


def generate_item_html(rng: Random) -> str:
    listing = {name: escape(text or "") for name, text in generate_listing(rng).items()}
    name_spans = (
        f'<span class="hidden">9</span><span> </span><span>{listing["company"]}</span>'
    )
    name_spans += f"<span class='wide model'>{listing['model']}</span>"
    link = rng.choice(
        [
            f'<a href="/a>b"><img src=x.jpg></a><A CLASS="big title">{name_spans}</A>',
            f"<a href=/car/>{name_spans}</a>",
            f'<a class="title"><span class="hidden"><span>In <b>hiding</b></span></span>{name_spans}</a>',
            f"<a href='/photo'></a><a>{name_spans}</a>",
            f"<abbr>{name_spans}</abbr>",
        ]
    )
    icons = f'<div class="icons-row-1"><i></i><span data-tooltip="{listing["drivetrain"]}"/></div>'
    icons = rng.choice(
        ["", '<p class="icons-row-1"><b data-tooltip="Stray"></b></p>']
    ) + rng.choice([f'<div class="icons">{icons}</div>', icons, ""])
    segment = rng.choice(
        [
            f'<span data-tooltip="Market Segment: X">{listing["class"]}</span>',
            f'<span DATA-TOOLTIP="EU: Market Segment: {listing["class"]}"></span>',
            '<span data-tooltip="Market Segment"></span>',
            "",
        ]
    )
    blocks = [
        rng.choice(
            [
                "<div>{}</div>",
                "<p><b>{}</b></p><hr>",
                '<li>{}<span class="label">Weight</span></li>',
            ]
        ).format(
            f'<span class="label">{label}</span><span class="sort hidden">1</span>'
            f"<span>{rng.choice(MEASUREMENTS[:8] + ['', '&nbsp;', '1 &lt; 2 < 3'])}</span>"
        )
        for label in rng.choices(LABELS, k=rng.randrange(12))
    ]
    specs = rng.choice([f'<div class="specs"><br>{"".join(blocks)}</div>'] * 5 + [""])
    specs += rng.choice(
        ["", '<div class="specs"><span class="label">Range</span></div>']
    )
    price = f'<div class="price_buy"><!-- was --> {listing["price_raw"].replace("£", "&pound;")}</div>'
    seat = f'<div class="tooltip-wrapper"><i></i> {listing["seat"]}</u></div>'
    css_class = rng.choice(["list-item"] * 4 + ["new\nlist-item", "list-item-ad"])
    return (
        f'<div class="{css_class}">{link}{icons}{segment}{seat}{specs}{price}</DIV>\n'
    )


def generate_page_html(rng: Random) -> str | None:
    decoy = '<div class="list-item"><a><span>Decoy</span></a></div>'
    items = "".join(generate_item_html(rng) for _ in range(rng.randrange(9)))
    page = f"<!DOCTYPE html><html><script>let a = '{decoy}';</script><body><!-- {decoy} -->{items}</body></html>"
    truncated = page[
        : page.rindex("<", 0, rng.randrange(len(page) * 3 // 4, len(page)))
    ]
    return rng.choice([page] * 8 + [truncated if items else page] * 3 + ["", None])


def build_small_tables() -> dict[str, list[dict]]:
    """Build tables too small for a top-N limit to mask a filter bug. Each vehicle has at most one quality issue."""
    defaults = {
        "manufacturer_id": 1,
        "class": "mini",
        **dict.fromkeys(SPEC_MEASURES, 50),
        "price_gbp": 40_000,
    }
    overrides = [
        {},
        {"model_name": None},
        {"class": None},
        {"manufacturer_id": 2},
        *({"price_gbp": price} for price in (None, 0, 9_999, 100_001, INT_MAX)),
        *({"range_miles": miles} for miles in (None, 0, 501)),
        *(dict.fromkeys(SPEC_MEASURES, value) for value in (None, 0, -1)),
    ]
    vehicles = [
        {
            "vehicle_id": index,
            "spec_id": index,
            "model_name": f"Type {index}",
            **defaults,
            **override,
        }
        for index, override in enumerate(overrides)
    ]
    records = [
        {
            "record_id": vehicle["spec_id"],
            "scraped_at": START,
            "company": "Aura",
            "model": vehicle["model_name"],
        }
        | {
            "price_raw": f"£{vehicle['price_gbp']}",
            "range_raw": f"{vehicle['range_miles']} mi",
        }
        for vehicle in vehicles
    ]
    return {
        "manufacturers": [{"manufacturer_id": 1, "manufacturer_name": "Aura"}],
        "vehicles": vehicles,
        "vehicle_specs": vehicles,
        "scraped_listings": [*records, records[0] | {"record_id": -1, "company": " "}],
    }


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    pages = [
        {
            "page_id": page_id,
            "url": f"https://cars.example/{page_id % 3}",
            "fetched_at": START + timedelta(hours=12 * rng.randrange(8)),
            "http_status": rng.choice([200] * 8 + [399, 400, 503, None]),
            "html": generate_page_html(rng),
        }
        for page_id in rng.sample(range(500), 70)
    ]
    files = [
        {
            "file_id": file_id,
            "file_name": "listings.csv",
            "written_at": START,
            "csv_text": csv_text(rng),
        }
        for file_id in rng.sample(range(-20, 500), 90)
    ]
    return {
        "listing_pages": pages,
        "scrape_files": files,
        "scraped_listings": scraped_listings(rng),
        "bronze_listings": bronze_listings(rng),
        **generate_star_schema(rng),
    }
