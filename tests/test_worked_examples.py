"""Tests on small synthetic inputs with hand-computed results, covering ties, nulls and boundary conditions."""

import re
from datetime import date, datetime
from functools import partial

import pandas as pd
import pytest

from tallyforge.operators.trading import BAR_SCHEMA, backtest, simulate_trades
from tallyforge.plans import (
    activity,
    insider,
    listings,
    marketplace,
    rentals,
    sales,
    weather,
)
from tallyforge.runtime import create_local_dataframe
from tests.support import (
    assert_same_rows,
    day,
    to_pandas,
    load_csv,
    physical_plan,
    write_rows,
)

GONE = datetime(2020, 1, 1)


@pytest.fixture
def given(tmp_path):
    return partial(write_rows, tmp_path)


@pytest.fixture
def marts(given):
    def make_substances(*entries):
        return [
            dict(zip(("cas_number", "substance_name", "deleted_at"), entry))
            for entry in entries
        ]

    given(
        "companies",
        "company_id company_name verified number_of_products in_trial has_signed_up business_owner is_house",
        (1, "Acme", True, 1, True, True, {"owner_name": "Kim", "is_active": None}),
        (2, None, True, 1, True, None, {"owner_name": "Lee", "is_active": False}),
        (3, "xy", True, 1),
        (4, "Acme", None, 0),
        (5, "Acme", True, 1, False, False, None, True),
    )
    given(
        "products",
        "product_id company_id product_name number_of_requests is_active substances deleted_at",
        (
            1,
            1,
            "p",
            4,
            True,
            make_substances(("A", "acid"), ("A", "acid"), ("B", "base", GONE)),
        ),
        (2, 1, "p", 1, True, make_substances(("A", "acid"))),
        (3, 2, None, None, True, make_substances(("C", "acid"))),
        (4, 2, "q", 7, True, None),
        (5, 3, "r", 100, True, make_substances(("A", "acid"))),
        (6, 4, "s", 50, True, make_substances(("B", "base")), GONE),
        (7, 5, "t", 2, False, make_substances(("B", "base"), ("D", "dye"))),
    )
    negotiations = [(1, 1, 1, 3), (1, 1, 1, 3), (2, 2, 2, None)]
    negotiations += [(3, 3, 3, 9), (4, 4, 3, 9), (5, 5, 3, 9), (6, 1, 99, 9)]
    return given(
        "negotiations",
        "negotiation_id seller_id product_id number_of_offers",
        *negotiations,
    )


def test_supplier_scores(spark, marts):
    # Market totals (negotiations, offers): A (2, 3), B (1, 3). Top request counts: A acid 5, B base 4, C acid 0.
    assert_same_rows(
        marketplace.supplier_market_scores(spark, marts),
        [
            (1, 2, 9, 3, 6, 5.0, 3.0, 2.0, ["A", "B"]),
            (2, 0, 0, 0, 0, None, -1.0, 0.0, ["C"]),
            (3, 1, 100, 2, 3, 100.0, 50.0, 1.5, ["A"]),
            (5, 2, 4, 1, 3, 2.0, 4.0, 1.5, ["B", "D"]),
        ],
    )
    expected_densities = [
        (1, 1, 2, 1.0, 2.5),
        (2, 2, 2, 2 / 3, 5 / 3),
        (4, 1, 1, 1.0, 4.0),
    ]
    assert_same_rows(
        marketplace.supplier_density_scores(spark, marts), expected_densities
    )
    result = marketplace.supplier_scorecard(spark, marts)
    result = result.select("company_id", "in_trial", "account_owner", "top30_count")
    assert_same_rows(
        result,
        [
            (1, "Yes", "Kim", 2),
            (2, "Yes", None, 2),
            (3, "No", None, None),
            (5, "No", None, None),
        ],
    )


def test_membership_comparison(spark, marts, tmp_path):
    result = marketplace.supplier_membership_comparison(
        spark, marts, str(tmp_path / "out")
    )
    expected = [
        ("signed_up", 1, 1, 2.5, 2.5),
        ("trial", 1, 1, 5 / 3, 5 / 3),
        ("neither", 2, 0, None, None),
    ]
    assert_same_rows(
        result.where("score_name = 'request_density'").drop("score_name"), expected
    )
    assert sorted(pd.read_parquet(tmp_path / "out" / "prospects")["company_id"]) == [
        2,
        3,
        5,
    ]
    assert len(load_csv(tmp_path / "out" / "correlations")) == 15


def test_membership_medians_are_exact(spark, medium, tmp_path):
    result = marketplace.supplier_membership_comparison(spark, medium, str(tmp_path))
    scorecard = pd.read_parquet(tmp_path / "scores").assign(status="neither")
    scorecard.loc[scorecard["in_trial"] == "Yes", "status"] = "trial"
    scorecard.loc[scorecard["has_signed_up"] == "Yes", "status"] = "signed_up"
    scores = scorecard.melt("status", ["product_density", "request_density"]).groupby(
        ["status", "variable"]
    )["value"]
    assert_same_rows(
        result,
        scores.agg(["size", "count", "mean", "median"]).reset_index().values.tolist(),
    )


@pytest.mark.parametrize(
    ("job", "joins"),
    [
        (marketplace.supplier_market_scores, 2),
        (marketplace.supplier_density_scores, 1),
        (insider.foreign_pc_use, 1),
    ],
)
def test_skewed_keys_are_aggregated_before_join(spark, small, job, joins):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    plan_nodes = re.findall(
        r"Left(?:Semi|Anti)|Aggregate|FileScan", physical_plan(job(session, small))
    )
    assert len(re.findall(r"Left\w+ Aggregate", " ".join(plan_nodes))) >= joins


@pytest.fixture
def campaigns(given):
    given(
        "campaign_emails",
        "email_id customer_id email_created email_open email_click",
        *[("c", 1, day(0), day(10.9))] * 2,
        ("c", 2, day(1), None, day(10)),
        ("c", None, day(2), day(10)),
        ("d", 3, day(3)),
    )
    given(
        "bookings",
        "booking_id customer_id booking_creation booking_price booking_is_cancelled",
        (1, 1, day(3.9), 1.0, False),
        (2, 1, day(4), 2.0, False),
        (3, 1, day(10.1), 4.0, False),
        *[(4, 2, day(16.9), 8.0, False)] * 2,
        (5, 2, day(17), 16.0, False),
        (6, 2, day(11), 32.0, None),
        (7, None, day(11), 64.0, False),
    )
    return given(
        "web_analytics",
        "event_date ga_campaigns ga_sessions ga_transactions ga_transactions_revenue",
        *[(date(2023, 3, 1), "c", 10, 1, 5.0)] * 2,
        (date(2023, 3, 2), "c", None, 0, -1.0),
        (date(2023, 3, 2), "C", 99, 9, 9.0),
    )


def test_funnel_deduplicates_and_uses_seven_day_attribution_window(spark, campaigns):
    expected = [("c", 3, 2, 1, 2, 12.0, 10, 1, 4.0), ("d", 1, 0, 0, 0, 0.0, 0, 0, 0.0)]
    assert_same_rows(rentals.campaign_funnel_attribution(spark, campaigns), expected)


def test_report_fans_out_duplicates_and_uses_six_day_lookback(spark, campaigns):
    # Join fan-out: 2 emails x bookings 2 and 3 (customer 1) + 1 email x 3 rows (customer 2) = 7 pairs, x 3 web rows.
    expected = [("c", date(2023, 3, 2), 4, 21, 1, 1, 140, 14, 14, 63.0, 70.0)]
    assert_same_rows(rentals.campaign_report_load(spark, campaigns), expected)


def test_usb_evidence(spark, given):
    data_dir = given(
        "staff_activity",
        "event_id log_name user_name occurred_at pc activity filename sender recipient",
        (1, "employee", "ann", None, "pc1"),
        (2, "employee", "bo", None, "pc2"),
        (3, "usb", "ann", day(6.9), "pc2", "usb_insert"),
        (4, "usb", "ann", day(8.1), "pc2", "usb_insert"),
        (5, "usb", "ann", day(20), "pc2", "usb_remove"),
        (6, "usb", "bo", day(7), "pc2", "usb_insert"),
        (7, "usb", "guest", day(7), "pc2", "usb_insert"),
        (8, "usb", "bo", None, "pc1", "usb_insert"),
        *[(10, "file", "ann", day(6), None, None, "plans")] * 2,
        (11, "file", "bo", day(8.99), None, None, "plans"),
        (12, "file", "bo", day(9), None, None, "too late"),
        (13, "file", "ann", day(5.99), None, None, "too early"),
        (14, "file", "guest", day(7), None, None, "plans"),
        (15, "file", "ann", day(7)),
        (16, "email", "ann", day(7), None, None, None, "a@x", "a@x"),
        (17, "email", "ann", day(7), None, None, None, "a@x", "A@X"),
        (18, "email", "bo", day(7), None, None, None, "b@x", "b@x"),
    )
    expected = [
        ("ann", "pc2", "file", "plans", 2, 1),
        ("ann", "pc2", "self_mail", "a@x", 1, 1),
    ]
    assert_same_rows(insider.usb_incident_evidence(spark, data_dir), expected)


def test_parses_weekly_hours_from_timesheet_csv(spark, tmp_path):
    header = "user_name,monday,tuesday,wednesday,thursday,friday,saturday,sunday"
    (tmp_path / "sheet.csv").write_text(
        f"{header}\nann,08:30-17:00,,,,7:15-12:15,,\nbo,off,,,,,,23:45-23:45\n"
    )
    result = insider.tidy_hours_file(spark, str(tmp_path / "sheet.csv"), str(tmp_path))
    assert_same_rows(
        result, [("ann", 2, 7.25, 17.0, 13.5, 0), ("bo", 2, 23.75, 23.75, 0.0, 1)]
    )
    assert list(pd.read_parquet(tmp_path / "weekly_hours")) == result.columns


def test_weather_gaps_are_forward_filled_then_backfilled(spark, given):
    data_dir = given(
        "weather_readings",
        "reading_id station_wban observed_at temperature wind_direction",
        (5, "a", day(0), -9999, 90),
        (2, "a", day(1), 15, 999),
        (3, "a", day(1), 25, None),
        (1, "a", day(200), -999, 180),
        (4, "b", day(1), 9999, 10),
    )
    result = weather.weather_clean_fill(spark, data_dir)
    result = result.select(
        "reading_id", "temperature", "wind_direction", "missing_count"
    )
    expected = [
        (5, 1.5, 90.0, 7),
        (2, 1.5, 90.0, 7),
        (3, 2.5, 90.0, 7),
        (1, 2.5, 180.0, 7),
        (4, None, 10.0, 7),
    ]
    assert_same_rows(result, expected)


def test_redials(spark, given):
    data_dir = given(
        "events",
        "event_id user_id ts event_type",
        (9, 1, day(0), "call"),
        (2, 1, day(0.5), None),
        (2, 1, day(0.5), "error"),
        *[(3, 1, day(1), "call")] * 2,
        (4, 1, day(3), "error"),
        (5, 2, day(2)),
        (6, None, day(1)),
        (7, 1, None),
    )
    result = activity.redial_counters(spark, data_dir)
    result = result.select(
        "event_id", "later_same_day", "next_day_calls", "second_day_calls"
    )
    first_day_rows = [(9, 2, 2, 0), (2, 1, None, None), (2, 0, 2, 0)]
    assert_same_rows(
        result,
        [*first_day_rows, (3, 1, 0, 1), (3, 0, 0, 1), (4, 0, None, None), (5, 0, 0, 0)],
    )


def test_channel_totals_include_orders_without_country(spark, given):
    given("customer", "c_custkey c_nationkey", (1, 7), (2, None))
    data_dir = given(
        "orders",
        "o_orderkey o_custkey o_orderpriority",
        (1, 1, "web"),
        (2, 2, "web"),
        (3, 9, "web"),
    )
    result = sales.kpi_dimension_totals(spark, data_dir).select(
        "dimension", "member", "order_count"
    )
    assert_same_rows(result, [("country", "7", 1), ("channel", "web", 3)])


def test_model_with_single_rating_is_ranked(spark, given):
    rows = [
        (1, "rare", '{"rating": 5}'),
        (2, "usual", '{"rating": 5}'),
        (3, "usual", '{"rating": 4}'),
    ]
    result = to_pandas(
        listings.top_rated_models(
            spark, given("car_listings", "listing_id model details", *rows)
        )
    )
    assert result.sort_values("place")["model"].tolist() == ["rare", "usual"]


# Each day pairs an input bar (open, high, low, support, signal) with the expected (entry, stop, target, result).
TRADING_DAYS = {
    "the first bar only opens": ((10, 99, 0, 4, 0), (10, 0, 30, 0)),
    "touching the target is not enough": ((11, 30, 9, 5, 6), (10, 0, 30, 0)),
    "a signal sets the next stop, which beats the target": (
        (9, 40, 6, 3, 0),
        (10, 6, 30, -4),
    ),
    "a trade reopens on the last support": ((8, 9, 7, 20, 0), (8, 3, 18, 0)),
    "the target is passed": ((9, 19, 8, 20, 0), (8, 3, 18, 10)),
    "below the last support its own one counts": ((12, 33, 11, 2, 7), (12, 2, 32, 20)),
    "a signal also sets a new trade's stop and target": (
        (10, 11, 8, 1, 0),
        (10, 7, 16, 0),
    ),
}


def test_backtest_across_arrow_batches_and_instruments(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = [
        (instrument, day(day_offset).date(), *map(float, bar + expected_trade))
        for instrument in range(20)
        for day_offset, (bar, expected_trade) in enumerate(
            list(TRADING_DAYS.values())[: instrument + 1]
        )
    ]
    assert_same_rows(
        backtest(
            create_local_dataframe(session, (row[:7] for row in rows), BAR_SCHEMA)
        ),
        rows,
    )


@pytest.mark.parametrize("later_day", [4, 5])
def test_rejects_duplicate_or_out_of_order_bar(later_day):
    prices = dict.fromkeys(["open", "high", "low", "support", "signal"], 1.0)
    bar = pd.DataFrame([{"user_id": 1, "bar_day": 5, **prices}])
    with pytest.raises(ValueError, match="out of order"):
        simulate_trades(bar.assign(bar_day=later_day), simulate_trades(bar, None)[1])
