"""Tests for reporting job outputs and the alternative input formats the jobs accept."""

import html
import json
import re

import pandas as pd
import pytest

from tallyforge.plans import (
    activity,
    listings,
    loans,
    marketplace,
    rentals,
    sales,
    text,
    vectors,
)
from tests.support import assert_same_rows, to_pandas, load, load_csv, write_table


def test_scorecard_raises_when_marts_are_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="negotiations"):
        marketplace.supplier_scorecard(spark, write_table(tmp_path, "companies", []))


def test_scorecard_rerun_overwrites_both_outputs(spark, small, rough, tmp_path):
    marketplace.supplier_scorecard(spark, rough, str(tmp_path))
    company_count = marketplace.supplier_scorecard(spark, small, str(tmp_path)).count()
    all_scores = pd.read_parquet(tmp_path / "all_scores")
    assert (
        len(all_scores)
        == all_scores["company_id"].nunique()
        == company_count
        == len(pd.read_parquet(tmp_path / "scores"))
    )
    assert {"cas_list", "product_count", "market_offers"} <= set(all_scores)


def test_report_load_appends_and_returns_only_new_rows(spark, small, tmp_path):
    first_count, second_count = (
        rentals.campaign_report_load(spark, small, str(tmp_path)).count()
        for _ in range(2)
    )
    assert (
        0
        < first_count
        == second_count
        == len(pd.read_parquet(tmp_path / "campaign_report")) / 2
    )


def test_booking_counts(spark, rough, tmp_path):
    rentals.booking_economics(spark, rough, str(tmp_path))
    bookings = load(rough, "bookings").drop_duplicates("booking_id")
    expected = [
        len(bookings),
        bookings["booking_is_cancelled"].eq(False).sum(),
        bookings["customer_id"].nunique(),
    ]
    assert load_csv(tmp_path / "booking_counts").values.tolist() == [expected]


def test_frequent_itemsets_from_basket_files(spark, tmp_path):
    (tmp_path / "baskets.txt").write_text("b a  a\n\n a b c\n   \nc\n")
    result = marketplace.frequent_substance_sets(
        spark, "", str(tmp_path), basket_path=str(tmp_path / "baskets.txt")
    )
    expected = {"a": 2, "b": 2, "c": 2, "a b": 2, "a c": 1, "b c": 1, "a b c": 1}
    assert_same_rows(result.select("itemset", "basket_count"), expected.items())
    assert sorted(
        line
        for part in tmp_path.glob("itemsets/*.txt")
        for line in part.read_text().splitlines()
    ) == sorted(expected)


def test_listing_cleaning_is_idempotent(spark, small, tmp_path):
    first_run_rows = listings.car_listings_clean(spark, small, str(tmp_path)).collect()
    assert_same_rows(
        listings.car_listings_clean(spark, small, str(tmp_path)), first_run_rows
    )
    assert {"brand", "link", "reg_date"} <= set(
        pd.read_parquet(max(tmp_path.glob("adverts/version-*")))
    )


def test_column_pruning_preserves_row_count(spark, small, tmp_path):
    verdicts = to_pandas(listings.sparse_column_pruning(spark, small, str(tmp_path)))
    pruned = pd.read_parquet(tmp_path / "pruned")
    assert list(pruned) == [
        "listing_id",
        *verdicts.query("verdict == 'keep'")["column_name"],
    ]
    assert len(pruned) == len(load(small, "car_listings"))


def test_page_extraction_matches_regex_reference(spark, medium):
    condition_labels = {
        "10": "Like New",
        "9.9": "Like New",
        "9.75": "Like New",
        "9.5": "Like New",
        "9.25": "Excellent",
        "9": "Excellent",
    }
    condition_labels |= {
        "8.75": "Good",
        "8.5": "Good",
        "8": "Good",
        "8.25": "Fair",
        "7.75": "Fair",
        ".": "New",
    }

    def parse_page(listing_id, page_html):
        def extract_text(pattern, match_index=0):
            matches = re.findall(pattern, page_html, re.DOTALL)
            return (
                html.unescape(re.sub("<.*?>", "", matches[match_index])).strip()
                if matches
                else None
            )

        price = (extract_text('itemprop="price" content="(.*?)"') or "").split(".")[0]
        colour, gearbox = (
            extract_text(rf'{label}:</div>\s*<div class="value">(.*?)</div>', -1)
            for label in ("Colour", "Gearbox")
        )
        grade = (
            (extract_text('<span class="condition">(.*?)</span>') or "")
            .split("/")[0]
            .split("(")[-1]
        )
        title = extract_text('og:title" content="(.*?)"')
        link = extract_text("<a .*?>(.*?)</a>")
        return (
            listing_id,
            title,
            int(price) if price.isdigit() else None,
            colour,
            gearbox,
            link,
            condition_labels.get(grade, "Sealed"),
        )

    pages = load(medium, "car_listings")[["listing_id", "page_html"]].dropna()
    assert_same_rows(
        listings.listing_page_extract(spark, medium),
        [parse_page(*page) for page in pages.values],
    )


def test_page_extraction_keeps_rows_for_malformed_html(spark, rough):
    assert (
        listings.listing_page_extract(spark, rough).count()
        == load(rough, "car_listings")["page_html"].count()
    )


def test_feed_merge_deduplicates_reposted_listings(spark, tmp_path):
    (tmp_path / "archive").write_text(
        "listing_id,model,link\n1,big_VAN,x\n2,other,x\n3,,\n4,b,\n5,c,y\n6,d,y\n"
    )
    (tmp_path / "prices").write_text('1\t $1,200\n2\t5\n3\t""\n4\tPOA\n6\t7\n')
    (tmp_path / "counts").write_text('{"listing_id": 4, "reviews": 9, "unused": 1}\n')
    expected = [
        (1, "Big Van", " $1,200", None, 1),
        (3, None, "", None, 0),
        (4, "B", "POA", 9, 0),
    ]
    assert_same_rows(
        listings.merge_listing_feeds(spark, str(tmp_path), str(tmp_path / "out")),
        expected,
    )
    assert len(load_csv(tmp_path / "out" / "master")) == 3


def test_firm_responses_are_ingested_as_typed_table(spark, tmp_path):
    response = [
        ["firm.id", "flag.x", "geo.id", "firm.balance"],
        ["7", "a", None, "-1.5"],
    ]
    (tmp_path / "page.json").write_text(json.dumps(response))
    assert [
        row.asDict()
        for row in sales.ingest_firm_responses(spark, str(tmp_path)).collect()
    ] == [{"firm_id": 7, "geo_id": None, "firm_balance": -1.5}]


@pytest.mark.parametrize(
    ("job", "name"),
    [(activity.redial_counters, "call_log"), (activity.trade_position_replay, "bars")],
)
def test_csv_output_matches_result_shape(spark, small, tmp_path, job, name):
    result = job(spark, small, str(tmp_path))
    assert load_csv(tmp_path / name)[result.columns].shape == to_pandas(result).shape


def test_loan_treatment_flags_and_imputes_missing_values(spark, rough, tmp_path):
    loans.loan_data_treatment(spark, rough, str(tmp_path))
    treated = pd.read_parquet(tmp_path / "treated")
    assert (
        treated["debtinc_missing"].sum() == load(rough, "loans")["debtinc"].isna().sum()
    )
    assert treated.drop(columns="bad").notna().all(axis=None)


def test_classifies_vectors_from_fixed_width_files(spark, tmp_path):
    (tmp_path / "train.txt").write_text(
        "  0   0  1\n  1   0  1\n 10  10  2\n  9  10  2\n\n"
    )
    (tmp_path / "test.txt").write_text("  1   1  1\n  8   9  1\n")
    result = vectors.classify_vector_files(
        spark, str(tmp_path / "train.txt"), str(tmp_path / "test.txt"), k=3
    )
    assert_same_rows(result.drop("vec_id"), [(3, 1, 1.0, 0.5), (3, 2, 0.0, 0.5)])
