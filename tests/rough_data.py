"""Generate schema-valid copies of the tables with the nulls, duplicates, skew and edge cases that tend to break jobs."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallyforge.sources.tables import SCHEMAS
from tests.support import write_table

# Non-nullable columns, in addition to the first column of each table.
NON_NULL_COLUMNS = {
    "bookings": {"booking_creation"},
    "campaign_emails": {"email_created"},
    "car_listings": {"website"},
    "loans": {"loan_amount"},
    "packets": {"capture", "captured_at", "frame_bytes"},
    "revenue_measures": {"lob", "measure_name", "year_month"},
    "staff_activity": {"log_name"},
    "weather_readings": {"observed_at", "station_wban"},
}

# Tables where rows sharing an ID are exact duplicates, followed by all tables that allow duplicate rows.
TABLES_WITH_DUPLICATE_IDS = {"bookings", "negotiations", "staff_activity"}
TABLES_WITH_DUPLICATES = {
    *TABLES_WITH_DUPLICATE_IDS,
    "campaign_emails",
    "events",
    "lineitem",
    "web_analytics",
}

# To simulate skew, about a third of each table's rows get the same values in these columns.
HOT_KEY_COLUMNS = {
    "bookings": ["customer_id"],
    "campaign_emails": ["email_id", "customer_id"],
    "car_listings": ["brand", "link"],
    "customer": ["c_nationkey", "c_acctbal"],
    "documents": ["text"],
    "embeddings": ["embedding"],
    "events": ["user_id"],
    "lineitem": ["l_partkey", "l_suppkey"],
    "loans": ["home_value", "clage"],
    "negotiations": ["product_id"],
    "orders": ["o_custkey"],
    "packets": ["capture", "ip_protocol", "src_ip", "src_port", "dst_ip", "dst_port"],
    "products": ["company_id"],
    "staff_activity": ["user_name"],
    "weather_readings": ["station_wban"],
}

# Synthetic edge-case strings.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "none",
    "All",
    " Éa_b  c ",
    'say "hi", ok; \\N',
    "tab\there",
    "two\nlines",
    "日本語 😀",
    "#x",
    "it's {a}",
]

# The first timestamp falls in the North American daylight saving gap, so it is not a valid local time there.
EDGE_CASE_TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 30, 0, 999_999),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
]


def _edge_case_value(value: object, rng: random.Random) -> object:
    if isinstance(value, float):
        return rng.choice([math.nan, math.inf, -math.inf, 0.0, -value])
    if isinstance(value, str):
        return rng.choice([*EDGE_CASE_TEXTS, value.upper(), value[: len(value) // 2]])
    if isinstance(value, datetime):
        return rng.choice([*EDGE_CASE_TIMESTAMPS, value + timedelta(microseconds=1)])
    if isinstance(value, list):
        return rng.choice([[], value + value, [None, *value[1:]]])
    return rng.choice([0, -value]) if type(value) is int else value


def write_dirty_tables(source_dir: str, output_dir: Path) -> str:
    rng = random.Random(7)
    for name in SCHEMAS:
        rows = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        id_column, *columns = rows[0]
        if name in TABLES_WITH_DUPLICATE_IDS:
            rows = list({row[id_column]: row for row in rows}.values())
        hot_key = {
            column: next(row[column] for row in rows if row[column] is not None)
            for column in HOT_KEY_COLUMNS.get(name, ())
        }
        if "customer_id" in hot_key:
            hot_key["customer_id"] = 1
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(hot_key)
            for column in columns:
                random_draw = rng.random()
                if random_draw < 0.02 and column not in NON_NULL_COLUMNS.get(name, ()):
                    row[column] = None
                elif random_draw > 0.98 and column != "year_month":
                    row[column] = _edge_case_value(row[column], rng)
        if name in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        for part in range(2):
            write_table(output_dir, name, rows[part::2], part)
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for name in SCHEMAS:
        write_table(output_dir, name, [])
    return str(output_dir)
