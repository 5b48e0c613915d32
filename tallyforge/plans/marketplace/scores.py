"""Score the sellers on a chemicals marketplace as membership prospects.

The data can be skewed, as one company may list a large share of all products. Products and negotiations are therefore
pre-aggregated on their full keys before being joined to companies.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import sum_or_zero
from tallyforge.functions.numeric import rounded_ratio
from tallyforge.functions.strings import format_yes_no
from tallyforge.operators.ranking import top_rows
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.tables import read_table, require_tables

MARTS = ("companies", "products", "negotiations")
TOP_SUBSTANCE_COUNT = 30

SHEET_COLUMNS = [
    "company_id",
    "company_name",
    "in_trial",
    "has_signed_up",
    "account_owner",
    "requests_per_product",
    "market_share",
    "offer_rate",
    "product_density",
    "request_density",
    "top30_count",
]


def _is_false_or_null(flag_col: str) -> Column:
    """Check whether a boolean column is false, treating null as false."""
    return ~F.col(flag_col).eqNullSafe(True)


def _is_valid_company() -> Column:
    """Check that a company is not deleted and that its name does not indicate a test or abandoned account."""
    name = F.col("company_name")
    return F.isnull("deleted_at") & (
        name.isNull() | ((F.length(name) > 2) & ~name.rlike("(?i)delete"))
    )


def _is_eligible_for_market_scores() -> Column:
    return F.col("number_of_products") > 0


def _is_eligible_for_density_scores() -> Column:
    return _is_valid_company() & _is_false_or_null("is_house")


def cas_numbers() -> Column:
    """Return the distinct, non-null CAS registry numbers of a product's substances."""
    return F.array_distinct(F.array_compact("substances.cas_number"))


def get_most_requested_substances(
    companies: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the top substances by total requests for the active third-party products that contain them."""
    active_products = products.filter(
        F.col("is_active")
        & F.isnull("deleted_at")
        & _is_false_or_null("is_house")
        & _is_false_or_null("is_house_supplied")
    )
    active_products = active_products.join(
        companies.filter(_is_valid_company()), "company_id", "left_semi"
    )
    pairs = F.arrays_zip(
        F.col("substances.cas_number"), F.col("substances.substance_name")
    )
    substances = active_products.select(
        "number_of_requests",
        F.inline(F.array_distinct(pairs)).alias("cas_number", "substance_name"),
    )
    totals = substances.dropna(subset="cas_number").groupBy(
        "cas_number", "substance_name"
    )
    totals = totals.agg(sum_or_zero("number_of_requests").alias("total_requests"))
    order_by = [
        F.desc("total_requests"),
        "cas_number",
        F.asc_nulls_last("substance_name"),
    ]
    return top_rows(totals, order_by, TOP_SUBSTANCE_COUNT)


def get_most_negotiated_substances(
    companies: DataFrame, products: DataFrame, negotiations: DataFrame
) -> DataFrame:
    """Return the top substances by number of negotiations with verified third-party sellers, with offer totals."""
    sellers = companies.filter(
        _is_valid_company() & F.col("verified") & _is_false_or_null("is_house")
    )
    product_totals = (
        negotiations.distinct()
        .groupBy("seller_id", "product_id")
        .agg(
            F.count("*").alias("requests"),
            sum_or_zero("number_of_offers").alias("offers"),
        )
        .join(sellers, F.col("seller_id") == F.col("company_id"), "left_semi")
        .groupBy("product_id")
        .agg(F.sum("requests").alias("requests"), F.sum("offers").alias("offers"))
    )
    totals = (
        products.join(product_totals, "product_id")
        .select("requests", "offers", F.explode(cas_numbers()).alias("cas_number"))
        .groupBy("cas_number")
        .agg(
            F.sum("requests").alias("market_requests"),
            F.sum("offers").alias("market_offers"),
        )
    )
    return totals.orderBy(F.desc("market_requests"), "cas_number").limit(
        TOP_SUBSTANCE_COUNT
    )


def _compute_market_scores(
    companies: DataFrame, products: DataFrame, negotiations: DataFrame
) -> DataFrame:
    """Score each portfolio against the market, pre-aggregating both sides by substance to avoid join fan-out."""
    portfolio = (
        products.filter(F.isnull("deleted_at") & _is_false_or_null("is_house"))
        .withColumn("cas_number", F.explode(cas_numbers()))
        .groupBy("company_id", "cas_number")
        .agg(
            F.count_distinct("product_name").alias("names"),
            sum_or_zero("number_of_requests").alias("requests"),
        )
    )
    market = F.broadcast(
        get_most_negotiated_substances(companies, products, negotiations)
    )
    totals = (
        portfolio.join(market, "cas_number", "left")
        .groupBy("company_id")
        .agg(
            F.sum("names").alias("product_count"),
            F.sum("requests").alias("request_count"),
            sum_or_zero("market_requests").alias("market_requests"),
            sum_or_zero("market_offers").alias("market_offers"),
            F.count_if(F.isnull("market_requests")).alias("outside_market"),
            F.sort_array(F.collect_list("cas_number")).alias("cas_list"),
        )
    )
    return totals.select(
        "company_id",
        "product_count",
        "request_count",
        "market_requests",
        "market_offers",
        rounded_ratio("request_count", "product_count", 0).alias(
            "requests_per_product"
        ),
        F.coalesce(
            rounded_ratio("request_count", "market_requests", 2), F.lit(-1.0)
        ).alias("market_share"),
        rounded_ratio(
            "market_offers", F.col("market_requests") + F.col("outside_market"), 2
        ).alias("offer_rate"),
        "cas_list",
    )


def _compute_density_scores(companies: DataFrame, products: DataFrame) -> DataFrame:
    """Score each portfolio by joining it to the most requested substances on name; one name can match several."""
    portfolio = (
        products.filter(_is_false_or_null("is_house_supplied"))
        .select("company_id", F.inline_outer("substances"))
        .filter(F.isnull("deleted_at"))
        .drop("deleted_at")
        .distinct()
    )
    top_substances = get_most_requested_substances(companies, products).groupBy(
        "substance_name"
    )
    top_substances = top_substances.agg(
        F.count("*").alias("matches"), F.sum("total_requests").alias("requests")
    )
    weighted_row_count = F.sum(F.coalesce("matches", F.lit(1)))
    return (
        portfolio.join(F.broadcast(top_substances), "substance_name", "left")
        .groupBy("company_id")
        .agg(
            F.count("*").alias("portfolio_size"),
            sum_or_zero("matches").alias("top30_count"),
            (sum_or_zero("matches") / weighted_row_count).alias("product_density"),
            (sum_or_zero("requests") / weighted_row_count).alias("request_density"),
        )
    )


def top_requested_substances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most requested substances across the active products of valid companies."""
    return get_most_requested_substances(
        read_table(spark, data_dir, "companies"),
        read_table(spark, data_dir, "products"),
    )


def supplier_market_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's request share and offer rate in the market of the 30 most negotiated substances.

    A ``market_share`` of -1 means that the company lists none of these substances.
    """
    companies, products, negotiations = (
        read_table(spark, data_dir, mart) for mart in MARTS
    )
    scores = _compute_market_scores(companies, products, negotiations)
    return scores.join(
        companies.filter(_is_eligible_for_market_scores()), "company_id", "left_semi"
    )


def supplier_density_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between each company's portfolio and the 30 most requested substances."""
    companies = read_table(spark, data_dir, "companies")
    scores = _compute_density_scores(companies, read_table(spark, data_dir, "products"))
    return scores.join(
        companies.filter(_is_eligible_for_density_scores()), "company_id", "left_semi"
    )


def supplier_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the scorecard that account managers use to identify membership prospects.

    Writes and returns ``scores``. Also writes ``all_scores``, which adds the underlying counts and substances.
    """
    require_tables(spark, data_dir, *MARTS)
    companies, products, negotiations = (
        read_table(spark, data_dir, mart) for mart in MARTS
    )
    owner = F.col("business_owner")
    accounts = companies.filter(_is_eligible_for_market_scores()).select(
        "company_id",
        "company_name",
        format_yes_no("in_trial").alias("in_trial"),
        format_yes_no("has_signed_up").alias("has_signed_up"),
        F.when(~owner["is_active"].eqNullSafe(False), owner["owner_name"]).alias(
            "account_owner"
        ),
        _is_eligible_for_density_scores().alias("has_densities"),
    )
    scores = accounts.join(
        _compute_market_scores(companies, products, negotiations), "company_id"
    )
    densities = _compute_density_scores(companies, products)
    masked_cols = {
        name: F.when(F.col("has_densities"), F.col(name))
        for name in densities.drop("company_id").columns
    }
    scores = (
        scores.join(densities, "company_id", "left")
        .withColumns(masked_cols)
        .drop("has_densities")
    )

    output = JobOutput(spark, "supplier_scorecard", output_dir)
    return output.table(
        "scores", output.table("all_scores", scores).select(*SHEET_COLUMNS)
    )
