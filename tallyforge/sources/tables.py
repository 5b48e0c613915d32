"""Source tables and their explicit schemas.

A data directory stores each table as ``NAME.parquet`` (a file or a directory), or as ``NAME.csv`` with a header.
Schemas are never inferred. Timestamps have no time zone, so results do not depend on the session time zone.
"""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from tallyforge.sources.files import read_csv
from tallyforge.sources.paths import exists, glob_paths

SCHEMAS = {
    "bookings": """
        booking_id bigint, customer_id bigint, booking_is_cancelled boolean, booking_creation timestamp_ntz,
        booking_dep_date timestamp_ntz, booking_dest_date timestamp_ntz, booking_price double,
        supplier_commission double, travel_insurance_price double, travel_insurance_commission double,
        deductible_insurance_price double, deductible_insurance_commission double""",
    "campaign_emails": """
        email_id string, customer_id bigint, email_created timestamp_ntz, email_open timestamp_ntz,
        email_click timestamp_ntz""",
    "car_listings": """
        listing_id bigint, brand string, model string, website string, price string, mileage string, owners string,
        depreciation string, coe_left string, link string, page_html string, details string""",
    "companies": """
        company_id bigint, company_name string, business_owner struct<owner_name: string, is_active: boolean>,
        is_member boolean, in_trial boolean, has_signed_up boolean, number_of_products int, verified boolean,
        is_house boolean, registered_at timestamp_ntz, deleted_at timestamp_ntz""",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
    "loans": """
        loan_id bigint, bad int, loan_amount double, mortdue double, home_value double, reason string, job string,
        yoj double, derog double, delinq double, clage double, ninq double, clno double, debtinc double""",
    "negotiations": "negotiation_id bigint, seller_id bigint, product_id bigint, number_of_offers int",
    "onset_annotations": "annotation_id bigint, src_ip string, onset_at timestamp_ntz",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz,
        o_orderpriority string""",
    "packets": """
        packet_id bigint, captured_at timestamp_ntz, capture string, src_ip string, dst_ip string, src_port int,
        dst_port int, ip_protocol int, protocol string, frame_bytes int, tcp_flags int""",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "products": """
        product_id bigint, company_id bigint, product_name string, number_of_requests int, is_active boolean,
        is_house boolean, is_house_supplied boolean, deleted_at timestamp_ntz,
        substances array<struct<cas_number: string, substance_name: string, deleted_at: timestamp_ntz>>""",
    "revenue_measures": "row_id bigint, year_month int, lob string, measure_name string, measure_value double",
    "staff_activity": """
        event_id bigint, log_name string, occurred_at timestamp_ntz, user_name string, pc string, activity string,
        website string, filename string, sender string, recipient string""",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "weather_readings": """
        reading_id bigint, station_wban string, observed_at timestamp_ntz, temperature int, dew_point int,
        pressure int, wind_direction int, wind_speed int, sky_condition int, precipitation_1h int,
        precipitation_6h int""",
    "web_analytics": """
        event_date date, dataset string, ga_campaigns string, landing_page string, app_market string,
        app_language string, ga_sessions int, ga_transactions int, ga_transactions_revenue double""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema from Parquet, falling back to CSV."""
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if exists(spark, csv_path) and not exists(spark, parquet_path):
        return read_csv(spark, csv_path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(parquet_path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a declared Parquet table as a stream; files added to its directory become new micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the sorted names of the tables in a data directory."""
    return sorted(
        {
            PurePosixPath(path).stem
            for path in glob_paths(spark, f"{data_dir}/*.{{parquet,csv}}")
        }
    )


def require_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Fail fast with ``FileNotFoundError`` if any input table is missing."""
    available = list_tables(spark, data_dir)
    if missing := [name for name in names if name not in available]:
        raise FileNotFoundError(
            f"{data_dir} lacks the tables {missing}; it holds {available}."
        )
