"""Strict JSON parsing for unvalidated request bodies and job output."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    lit,
    map_keys,
    map_values,
    md5,
    schema_of_variant,
    when,
)

from msgledger.functions.columns import ColumnOrName, bind_once

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_strict_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as exactly one JSON value of ``data_type``, returning null if it is invalid.

    On its own, ``from_json`` ignores trailing text, accepts a single object as an array and
    returns partial results on a type mismatch. To detect all three, the text is embedded in a
    wrapper object with exactly two sentinel keys, one before it and one after. Both keys contain
    the hash of the text, so the input cannot close the wrapper or forge another.
    """

    def parse_wrapped(digest: Column) -> Column:
        start_key = concat(digest, lit("<"))
        end_key = concat(digest, lit(">"))
        prefix = concat(lit('{"frame":{"'), start_key, lit('":'))
        wrapped_json = concat(prefix, text, lit(',"'), end_key, lit('":null}}'))

        def extract_value(parsed: Column) -> Column:
            wrapper = parsed["frame"]
            is_valid = parsed["corrupt"].isNull() & (
                map_keys(wrapper) == array(start_key, end_key)
            )
            return when(is_valid, map_values(wrapper)[0])

        schema = f"frame map<string, {data_type}>, corrupt string"
        return bind_once(from_json(wrapped_json, schema, _OPTIONS), extract_value)

    return bind_once(md5(text), parse_wrapped)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variants, keeping the last value as in the rest of the document.

    This can only be set per session. Without it, Spark rejects the whole document.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_object_array(elements: Column) -> Column:
    """Check that a parsed array of structs is non-null and contains no JSON nulls."""
    return coalesce(forall(elements, lambda element: element.isNotNull()), lit(False))


def integer_value(variant: Column) -> Column:
    """Extract a JSON integer from a variant. Numeric strings and fractions return null."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))


def number_value(variant: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type`` if it is a JSON number that fits; otherwise return null."""
    return when(
        ~schema_of_variant(variant).isin("STRING", "BOOLEAN"),
        variant.try_cast(data_type),
    )
