"""Test the jobs that parse fetched pages. All HTML in these tests is synthetic."""

import csv
import logging
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests import brute_force
from tests.awkward import START
from tests.support import (
    assert_same_rows,
    append_input_tables,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)
from voltmart.plans.market.rankings import pages_to_value_ranking
from voltmart.plans.quality.scraping import (
    page_yield_audit,
    selector_coverage_daily,
    spec_label_report,
)


def page(page_id: int, html: str | None, http_status: int | None = 200) -> dict:
    return {
        "page_id": page_id,
        "url": "/cars",
        "fetched_at": START,
        "http_status": http_status,
        "html": html,
    }


def build_listing_html(company: str) -> str:
    return f'<div class="list-item"><a><span>{company}</span></a></div>'


def test_selector_coverage(spark, data_dir):
    counts_by_day = defaultdict(Counter)
    for page_row in read_table_rows(data_dir, "listing_pages"):
        items = [item for _, item in brute_force.get_linked_items(page_row)]
        listings = [brute_force.parse_item_listing(item) for item in items]
        counts_by_day[page_row["fetched_at"].date()].update(
            pages=1,
            failed_pages=int(brute_force.fetch_failed(page_row)),
            empty_pages=int(not items and not brute_force.fetch_failed(page_row)),
            listings=len(items),
            with_company=sum(bool(row["company"]) for row in listings),
            with_model=sum(bool(row["model"]) for row in listings),
            with_price=sum(bool(row["price_raw"]) for row in listings),
            with_specs=sum(
                bool(item.first("div", "specs").first("span", "label"))
                for item in items
            ),
        )
    expected = [{"fetch_date": day, **counts} for day, counts in counts_by_day.items()]
    assert_same_rows(collect_dicts(selector_coverage_daily(spark, data_dir)), expected)


def test_label_report(spark, data_dir):
    occurrences_by_label = defaultdict(list)
    for page_row in read_table_rows(data_dir, "listing_pages"):
        for _, item in brute_force.get_linked_items(page_row):
            for block in brute_force.extract_item_blocks(item):
                occurrences_by_label[block["label"], bool(block["field_name"])].append(
                    (page_row["fetched_at"], page_row["page_id"])
                )
    expected = [
        (*label, len(hits), len(set(hits)), min(hits)[0], max(hits)[0])
        for label, hits in occurrences_by_label.items()
    ]
    assert collect_sorted_tuples(spec_label_report(spark, data_dir)) == sorted(expected)


def test_value_ranking_requires_company_and_model_and_deduplicates_offers(
    spark, tmp_path
):
    def build_offer_html(company: str, model: str) -> str:
        specs_html = '<div class="specs"><p><span class="label">Range</span><span>200</span></p></div>'
        title_html = f'<a><span>{company}</span><span class="model">{model}</span></a>'
        return f'<div class="list-item">{title_html}{specs_html}<div class="price_buy">£40,000</div></div>'

    html = (
        build_offer_html("Aura", "One") * 2
        + build_offer_html("", "One")
        + build_offer_html("Aura", " ")
    )
    ranking_df = pages_to_value_ranking(
        spark, append_input_tables(tmp_path, listing_pages=[page(1, html)])
    )
    assert collect_sorted_tuples(ranking_df) == [
        ("Aura", "One", 40_000, 200, Decimal("0.005"))
    ]


def test_value_ranking(spark, data_dir):
    offers = set()
    for row in brute_force.parse_listings(read_table_rows(data_dir, "listing_pages")):
        price = brute_force.price_of(row["price_raw"]) or 0
        miles = brute_force.range_of(row["range_raw"]) or 0
        if (
            row["company"]
            and row["model"]
            and 10_000 <= price <= 100_000
            and 1 <= miles <= 500
        ):
            score = (Decimal(miles) / price).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            offers.add((row["company"], row["model"], price, miles, score))
    expected = sorted(offers, key=lambda offer: (-offer[-1], offer))[:20]
    assert [
        tuple(row) for row in pages_to_value_ranking(spark, data_dir).collect()
    ] == expected
