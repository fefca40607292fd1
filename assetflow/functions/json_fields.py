"""Typed access to fields of JSON request bodies.

Bodies are parsed once into a ``VARIANT`` column (``try_parse_json``), which
keeps each value's JSON type.  That lets the operators tell an absent key from
an explicit ``null`` and a JSON string from a number, which the request rules
depend on; ``from_json`` with a fixed schema would blur both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
DIGITS = r"^[0-9]+$"


def parse_body(body: str | Column = "body") -> Column:
    """The body as a VARIANT; NULL for malformed or empty text.

    A body that repeats a key counts as malformed.  Sessions that set ``spark.sql.variant.allowDuplicateKeys`` to true
    accept it and take the last value.
    """
    col = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(col)


def is_object(v: Column) -> Column:
    """True when the parsed body is a JSON object (not null, an array or a scalar)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, key: str) -> Column:
    """The raw variant value of ``key``: SQL NULL when absent, a variant null when JSON null."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def field_type(v: Column, key: str) -> Column:
    """JSON type of ``key`` as Spark names it (STRING, BIGINT, VOID for null, ...); NULL when absent."""
    return F.schema_of_variant(field(v, key))


def is_present(v: Column, key: str) -> Column:
    return field(v, key).isNotNull()


def is_null_value(v: Column, key: str) -> Column:
    """The key is present with an explicit JSON null."""
    return F.coalesce(field_type(v, key) == F.lit("VOID"), F.lit(False))


def string_value(v: Column, key: str) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(field_type(v, key) == F.lit("STRING"), F.try_variant_get(v, f"$.{key}", "string"))


def integer_value(v: Column, key: str) -> Column:
    """The value when it is a JSON integer, else NULL."""
    return F.when(field_type(v, key).isin(*INTEGER_TYPES), F.try_variant_get(v, f"$.{key}", "bigint"))


def int_value(v: Column, key: str) -> Column:
    """The value when it is a JSON integer that fits a 32-bit column, else NULL."""
    return integer_value(v, key).try_cast("int")


def integer_or_digits(v: Column, key: str) -> Column:
    """A JSON integer, or a JSON string of digits read as an integer; else NULL."""
    text = string_value(v, key)
    return F.coalesce(
        integer_value(v, key),
        F.when(text.rlike(DIGITS), text.try_cast("bigint")),
    )


def timestamp_value(v: Column, key: str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` string (``T`` may replace the space) as a timestamp, else NULL."""
    text = string_value(v, key)
    return F.when(
        text.rlike(TIMESTAMP_TEXT),
        F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"),
    )


def present_keys(v: Column) -> Column:
    """Sorted keys of a JSON object, including keys with null values; empty when not an object."""
    keys = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
    return F.when(is_object(v), F.array_sort(keys)).otherwise(F.array().cast("array<string>"))


def given(v: Column, key: str) -> Column:
    """Present with a non-null value."""
    return is_present(v, key) & ~is_null_value(v, key)


class BodyFields:
    """Selected body keys extracted once into plain columns.

    Rules over request bodies test the same key several times (present? null?
    a string? too long?).  Extracting each key's JSON type and text into its
    own column first keeps the rule expressions small, so Spark generates and
    compiles less code, and each value is read from the VARIANT once.
    """

    def __init__(self, keys, integer_keys=()):
        self.keys = tuple(keys)
        self.integer_keys = tuple(integer_keys)

    def columns(self, v: Column) -> list[Column]:
        cols = []
        for key in self.keys:
            cols.append(field_type(v, key).alias(f"_t_{key}"))
            cols.append(F.try_variant_get(v, f"$.{key}", "string").alias(f"_x_{key}"))
        for key in self.integer_keys:
            cols.append(int_value(v, key).alias(f"_i_{key}"))
        return cols

    def extract(self, df, body: str = "_v"):
        """``df`` with the field columns added (``df`` must hold the parsed body)."""
        return df.select("*", *self.columns(F.col(body)))

    def type(self, key: str) -> Column:
        return F.col(f"_t_{key}")

    def present(self, key: str) -> Column:
        return self.type(key).isNotNull()

    def null(self, key: str) -> Column:
        return F.coalesce(self.type(key) == F.lit("VOID"), F.lit(False))

    def given(self, key: str) -> Column:
        return self.present(key) & ~self.null(key)

    def text(self, key: str) -> Column:
        """The value as text whatever its JSON type (NULL when absent or null)."""
        return F.col(f"_x_{key}")

    def string(self, key: str) -> Column:
        """The value when it is a JSON string, else NULL."""
        return F.when(self.type(key) == F.lit("STRING"), self.text(key))

    def integer(self, key: str) -> Column:
        """The value when it is a JSON integer that fits a 32-bit column, else NULL."""
        return F.col(f"_i_{key}")

    def timestamp(self, key: str) -> Column:
        text = self.string(key)
        return F.when(text.rlike(TIMESTAMP_TEXT), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))
