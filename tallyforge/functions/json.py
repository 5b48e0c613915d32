"""Strict JSON parsing that rejects truncated documents and preserves each field's JSON type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions import as_column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_fields(df: DataFrame, json_col: str, fields_ddl: str) -> DataFrame:
    """Replace ``json_col`` with the fields in ``fields_ddl``, keeping only rows with exactly one complete JSON object.

    Declare a field as ``variant`` to read it with ``json_text``, ``json_integer`` or ``json_number``.
    """
    # Spark's parser stops after the first value and returns partial results for malformed input. Wrap the document
    # in a two-element array ending in a sentinel, which the parser only reaches if the document is complete and has
    # no trailing content. The sentinel is the document's own hash, so the input cannot spoof it.
    sentinel = F.sha1(json_col)
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(',{"_seal":"'), sentinel, F.lit('"}]')
    )
    documents = F.from_json(
        wrapped_json, f"array<struct<{fields_ddl}, _seal string>>", STRICT_JSON_OPTIONS
    )
    parsed_df = df.withColumns({json_col: documents, "_expected": sentinel})
    is_valid = (
        (F.size(json_col) == 2)
        & F.get(json_col, 0).isNotNull()
        & (F.get(json_col, 1)["_seal"] == F.col("_expected"))
    )
    return parsed_df.select(
        "*", F.inline(F.when(is_valid, F.slice(json_col, 1, 1)))
    ).drop(json_col, "_seal", "_expected")


def _cast_variant_if_type(
    variant: Column | str, type_pattern: str, target_type: str
) -> Column:
    return F.when(
        F.schema_of_variant(variant).rlike(f"^({type_pattern})"),
        as_column(variant).try_cast(target_type),
    )


def json_text(variant: Column | str) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return _cast_variant_if_type(variant, "STRING", "string")


def json_integer(variant: Column | str) -> Column:
    """Return the variant's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return _cast_variant_if_type(variant, "BIGINT", "bigint")


def json_number(variant: Column | str) -> Column:
    """Return the variant's value if it is a JSON number, otherwise null."""
    return _cast_variant_if_type(variant, "BIGINT|DECIMAL|DOUBLE", "double")
