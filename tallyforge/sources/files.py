"""Readers and writers for raw file formats. No reader relies on Spark's schema inference."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that round-trip whitespace, quotes, empty strings, nulls and microsecond timestamps.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# The reader maps empty fields to nullValue. With the default empty nullValue, quoted empty strings become null too.
CSV_NULL_SENTINEL = "\uffff"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    header: bool = True,
    sep: str = ",",
    **options,
) -> DataFrame:
    """Read delimited data from a file, directory or glob pattern.

    Pass ``multiLine=True`` if values contain line breaks; such files are not splittable.
    """
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, nullValue=CSV_NULL_SENTINEL
    )
    return reader.options(header=header, sep=sep, **options).csv(path)


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    mode: str = "error",
    rows_per_file: int = 0,
    **options,
) -> None:
    """Write delimited files of at most ``rows_per_file`` rows each (0 for no limit), with a header by default."""
    defaults = {
        **CSV_DIALECT,
        "header": True,
        "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    }
    rows.write.mode(mode).options(
        **defaults | options, maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines, keeping only the fields in ``schema``."""
    return spark.read.schema(schema).json(path)


def read_json_matrices(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines where each document is an array of rows and the first row is the header.

    All values are read as strings. All documents must have the same header, which defines the schema.
    """
    matrices = spark.read.text(path).select(
        F.from_json("value", "array<array<string>>").alias("matrix")
    )
    matrices = matrices.filter(F.size("matrix") > 0)
    headers = matrices.select(F.col("matrix")[0].alias("names")).distinct().take(2)
    if len(headers) != 1:
        raise ValueError(
            f"Expected one common header in {path}, found {[header.names for header in headers]}."
        )
    records = matrices.select(
        F.explode(F.slice("matrix", 2, F.size("matrix"))).alias("record")
    )
    return records.select(
        *(
            F.get("record", index).alias(name)
            for index, name in enumerate(headers[0].names)
        )
    )


def _split_line_fields() -> Column:
    return F.regexp_extract_all("value", F.lit(r"\S+"), 0)


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """Read one space-separated basket per line into sorted, distinct ``items``; blank lines are skipped."""
    baskets = spark.read.text(path).select(
        F.sort_array(F.array_distinct(_split_line_fields())).alias("items")
    )
    return baskets.filter(F.size("items") > 0)


def read_fixed_width_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless, space-padded numeric columns into ``embedding``, with the last column as ``label``."""
    lines = spark.read.text(path).select(
        _split_line_fields().try_cast("array<double>").alias("numbers")
    )
    return lines.filter(F.size("numbers") > 1).select(
        F.slice("numbers", 1, F.size("numbers") - 1).alias("embedding"),
        F.element_at("numbers", -1).try_cast("int").alias("label"),
    )


def read_labelled_documents(spark: SparkSession, root_dir: str) -> DataFrame:
    """Read ``root_dir/<label>/<file>`` into one row per file; ``doc_id`` is a stable hash of label and file name."""
    files = spark.read.option("recursiveFileLookup", True).text(
        root_dir, wholetext=True
    )
    label_dir = F.element_at(F.split("_metadata.file_path", "/"), -2)
    label = F.url_decode(F.replace(label_dir, F.lit("+"), F.lit("%2B")))
    return files.select(
        F.shiftrightunsigned(F.xxhash64(label, "_metadata.file_name"), 1).alias(
            "doc_id"
        ),
        F.col("value").alias("text"),
        label.alias("label"),
    )
