import math
from datetime import date, datetime
from statistics import NormalDist

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyforge.functions import calendar, html, numeric, parsing, strings
from tallyforge.functions.aggregates import mape, pearson, r_squared, smape
from tallyforge.functions.distributions import correlation_p_value, normal_quantile
from tallyforge.functions.json import (
    json_integer,
    json_number,
    json_text,
    with_json_fields,
)
from tallyforge.runtime import create_local_dataframe


@pytest.fixture
def check(spark):
    """Assert that an expression over column ``x`` maps each input to the expected output."""

    def assert_expression(expression, data_type, cases):
        results = (
            create_local_dataframe(spark, zip(cases), f"x {data_type}")
            .select(expression)
            .collect()
        )
        assert {
            input_value: result for input_value, (result,) in zip(cases, results)
        } == cases

    return assert_expression


def test_non_finite_values_become_null(check):
    check(
        numeric.finite_or_null("x"),
        "double",
        {1.5: 1.5, math.inf: None, -math.inf: None, math.nan: None, None: None},
    )


def test_rounded_ratio_rounds_half_away_from_zero(check):
    check(
        numeric.rounded_ratio("x", F.lit(200), 2),
        "bigint",
        {29: 0.15, -29: -0.15, 57: 0.29, 1: 0.01, 0: 0.0},
    )
    check(numeric.rounded_ratio(F.lit(5), "x", 0), "bigint", {2: 3.0, 0: None})


def test_floor_functions_are_exact_at_any_magnitude(check):
    check(
        numeric.floor_divide("x", 60),
        "bigint",
        {59: 0, -1: -1, -60: -1, 2**62 + 1: (2**62 + 1) // 60},
    )
    check(numeric.floor_as_double("x"), "double", {-0.5: -1.0, 2.9: 2.0, 1e300: 1e300})


def test_row_statistics_skip_nulls(spark):
    df = create_local_dataframe(
        spark, [(3.0, None, 4.0), (None, None, None)], "a double, b double, c double"
    )
    stats = (
        func(df.columns)
        for func in (
            numeric.row_sum,
            numeric.row_mean,
            numeric.row_range,
            numeric.row_l2_norm,
        )
    )
    assert df.select(*stats).collect() == [(7.0, 3.5, 1.0, 5.0), (0.0, None, None, 0.0)]


def test_error_metrics_handle_zeros_and_constants(spark):
    df = create_local_dataframe(
        spark,
        [(0.0, 0.0, 0.1), (10.0, 5.0, 0.1), (20.0, 30.0, 0.1)],
        "a double, p double, c double",
    )
    metrics = df.agg(
        mape("a", "p"),
        smape("a", "p"),
        r_squared("a", "p"),
        r_squared("c", "p"),
        pearson("c", "a"),
    ).first()
    assert tuple(metrics) == pytest.approx(
        (50.0, (200 / 3 + 40) / 3, 1 - 125 / 200, None, None)
    )


@pytest.mark.parametrize(
    ("grain", "frequency"),
    [("day", "D"), ("week_mon", "W-MON"), ("week_sun", "W-SUN"), ("month", "M")],
)
def test_period_end_matches_pandas(check, grain, frequency):
    days = pd.date_range("1969-12-20", "1970-01-12").append(
        pd.date_range("2024-02-24", "2024-03-12")
    )
    expected = {day.date(): day.to_period(frequency).end_time.date() for day in days}
    check(
        calendar.period_end(calendar.period_index("x", grain), grain), "date", expected
    )


def test_epoch_minutes_ignore_daylight_saving(check):
    cases = {
        datetime(2023, 3, 12, 2, 30, 59): "2023-03-12 02:30:00",
        datetime(1969, 12, 31, 23, 59, 1): "1969-12-31 23:59:00",
    }
    check(
        calendar.from_epoch_minute(calendar.epoch_minute("x")).cast("string"),
        "timestamp_ntz",
        cases,
    )


def test_number_parsing_is_strict(check):
    check(
        parsing.parse_unsigned_number("x"),
        "string",
        {
            "12": 12.0,
            "1.5": 1.5,
            "1.": None,
            "-1": None,
            "1e3": None,
            "7\n": None,
            "٣": None,
        },
    )
    abbreviations = {
        "921": 921,
        "64.9k": 64_900,
        "3.2M": 3_200_000,
        "1.0005k": 1001,
        "2.5": 3,
        "5K": None,
        "k": None,
    }
    check(parsing.parse_abbreviated_number("x"), "string", abbreviations)


def test_parses_compact_dates_and_durations(check):
    date_cases = {
        "24May21": date(2021, 5, 24),
        "01jAN69": date(1969, 1, 1),
        "29Feb68": date(2068, 2, 29),
        "31Feb21": None,
        "1May21": None,
    }
    check(parsing.parse_compact_date("x"), "string", date_cases)
    check(
        parsing.parse_duration_years("x"),
        "string",
        {"7yrs3mths": 7.25, "6mths": 0.5, "1yr": 1.0, "N.A": None},
    )


def test_string_cleaning(check):
    check(
        strings.strip_characters("x", leading="$", trailing="/yr"),
        "string",
        {"$$9/yr": "9", "ferry": "fe", " 1": " 1"},
    )
    check(
        strings.title_case("x"),
        "string",
        {"gT  line-x éCO": "Gt  Line-x Éco", "": "", None: None},
    )
    check(strings.split_distinct("x", ";"), "string", {"a; b;;a ": ["a", "b"], "": []})
    url_cases = {
        "https://h/IT-es?q=1/x": "it-es?q=1",
        "h/it": "",
        "https://h": "",
        "https://h//it": "",
        None: "",
    }
    check(strings.url_section("x"), "string", url_cases)


def test_json_parsing_keeps_only_valid_objects_and_preserves_field_types(spark):
    # The invalid documents are synthetic test data.
    invalid_docs = [
        '{"k": 1',
        '{"k": 1} x',
        '{"k": 1},null]',
        '{"k": 1},{"_seal": ""}]',
        '{"k": 1},{"k": 2}',
        "[1]",
        "null",
        "",
        "{'k': 1}",
        '{"k": NaN}',
        '[{"k": 1}]',
        "7",
        None,
    ]
    valid_cases = {
        '{"k": -7}': (-7, -7.0, None),
        ' {"k": 1.0} ': (None, 1.0, None),
        '{"k": "3"}': (None, None, "3"),
        '{"k": 9223372036854775808}': (None, 2.0**63, None),
        '{"a": {"k": 1}}': (None, None, None),
        '{"k": true}': (None, None, None),
        "{}": (None, None, None),
    }
    df = create_local_dataframe(
        spark,
        ((doc, doc) for doc in [*invalid_docs, *valid_cases]),
        "given string, text string",
    )
    result = with_json_fields(df, "text", "k variant").select(
        "given", json_integer("k"), json_number("k"), json_text("k")
    )
    assert {row[0]: row[1:] for row in result.collect()} == valid_cases


def test_extracts_html_attributes_regardless_of_order_and_quoting(check):
    cases = {
        '<meta name="x" content="no"><meta content=" A &amp; B > C " property="og:title">': "A & B > C",
        "<META property='og:title' content='it&apos;s &#233;'/>": "it's é",
        '<meta property=og:title data-content="no" content=bare>': "bare",
        '<meta property="og:title"><meta property="og:title" content="second">': None,
        '<meta property="og:title" content="cut': None,
    }
    check(
        html.decode_entities(
            html.extract_attribute("x", "meta", "content", property="og:title")
        ),
        "string",
        cases,
    )


def test_extracts_html_value_after_last_matching_label(check):
    label = '<div class="label">Colour:</div>'
    cases = {
        f'{label}<div class="value">Red</div>{label}\n<div class="wide value"> <b>Blue</b>&nbsp;</div>': "Blue",
        '<div class="label"> <i>Colour:</i> </div><div class="value"><div>Sea</div> green</div>x': "Sea green",
        f'{label}<div class="value">Red</div><!-- {label}<div class="value">Old</div> -->': "Red",
        f'{label}<div class="value">{"<br>" * 20_000}long': "long",
        label: None,
    }
    check(
        html.html_to_text(
            html.extract_labelled_value(html.strip_hidden_markup("x"), "Colour:")
        ),
        "string",
        cases,
    )


def test_html_extraction_handles_large_malformed_tags_and_deep_nesting(check):
    # The malformed pages are synthetic test data.
    label = '<div class="label">Colour&#58;</div>'
    cases = {
        f'<div class="notes" {"word " * 200_000}{label}<div class="value">Red</div>': "Red",
        f'{label}<div {"a=b " * 200_000}class="value">Tan</div>': "Tan",
        f'{label}<div class="value">{"<div>" * 50}deep{"</div>" * 50} blue</div> not this': "deep blue",
        f'</div></div>{label}<div class="value">a < b <i</div>': "a < b <i",
        '<div class="label">x' * 20_000 + '<a b="' * 20_000: None,
    }
    check(
        html.html_to_text(
            html.extract_labelled_value(html.strip_hidden_markup("x"), "Colour:")
        ),
        "string",
        cases,
    )


def test_html5_entities_are_decoded_once(check):
    cases = {
        "&ccaron;&check;&lpar;&amp;lt; &copy 1": "č✓(&lt; © 1",
        "&#x1F600;&#0065;&#150;&#xD800;&#99999999999;": "😀A\N{EN DASH}"
        + "\N{REPLACEMENT CHARACTER}" * 2,
        "R&D &unknown; & &#;": "R&D &unknown; & &#;",
        None: None,
    }
    check(html.decode_entities("x"), "string", cases)


def test_parses_time_strings_as_decimal_hours(check):
    cases = {
        "12:15": 12.25,
        " 8:6": 8.1,
        "24:00": 24.0,
        "24:01": None,
        "7:60": None,
        "noon": None,
        None: None,
    }
    check(parsing.parse_decimal_hours("x"), "string", cases)


def test_normal_quantile_has_double_precision(check):
    probabilities = [1e-300, 1e-12, 0.001, 0.075, 0.3, 0.5, 0.93, 1 - 1e-13]
    check(
        normal_quantile("x"),
        "double",
        {p: pytest.approx(NormalDist().inv_cdf(p), rel=1e-13) for p in probabilities},
    )


def test_correlation_p_values_match_closed_forms(check):
    correlations = [0.0, 0.1, -0.6, 0.999, 1.0]
    check(
        correlation_p_value("x", F.lit(3)),
        "double",
        {r: pytest.approx(2 * math.acos(abs(r)) / math.pi) for r in correlations},
    )
    check(
        correlation_p_value("x", F.lit(4)),
        "double",
        {None: None} | {r: pytest.approx(1 - abs(r)) for r in correlations},
    )
    # 2.000298 is the two-tailed 5% critical value of Student's t with 60 degrees of freedom.
    check(
        correlation_p_value("x", F.lit(62)),
        "double",
        {2.000298 / math.hypot(2.000298, 60**0.5): pytest.approx(0.05, rel=1e-5)},
    )
