"""Strict JSON parsing and typed field access on VARIANT values.

``try_parse_json`` already rejects ``NaN``, single quotes, comments, leading
zeros and truncated text, and with ``spark.sql.variant.allowDuplicateKeys``
a repeated key keeps its last value. It does, however, accept text after the
first value (``{"a":1} junk`` parses as ``{"a":1}``). :func:`is_strict_json`
closes that gap without leaving the JVM: the text is wrapped as
``[<text>,"<sha-256 of text>"]``; only a text that is exactly one JSON value
yields a two-element array whose second element is that hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that reads as a decimal number once trimmed: optional sign, digits with
# an optional fraction (or a bare fraction), optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def is_strict_json(text: Column | str) -> Column:
    """True when ``text``, apart from surrounding white space, is one JSON value."""
    return parse_strict(text).isNotNull()


def parse_strict(text: Column | str) -> Column:
    """The parsed VARIANT of ``text`` when it is exactly one JSON value, else null.

    The text is parsed once, inside the wrapping array. A parsed JSON ``null``
    is a VARIANT null, which is not a SQL null.
    """
    t = _col(text)

    def checked(digest: Column) -> Column:
        wrapped = F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"'), digest, F.lit('"]')))
        return _once(wrapped, lambda w: F.when(
            F.try_variant_get(w, "$[1]", "string") == digest, F.try_variant_get(w, "$[0]", "variant")))

    return _once(F.sha2(t, 256), checked)


def json_type(v: Column) -> Column:
    """JSON type of a VARIANT value: array, boolean, number, object, string, null.

    SQL null (a missing field) gives SQL null.
    """
    schema = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(F.is_variant_null(v), F.lit("null"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("number")))


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``), SQL null when absent."""
    return F.try_variant_get(v, path, "variant")


def field_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    f = field(v, path)
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def field_boolean(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON boolean, else null."""
    f = field(v, path)
    return F.when(F.schema_of_variant(f) == "BOOLEAN", F.try_variant_get(f, "$", "boolean"))


def strip_space(s: Column) -> Column:
    """``s`` without leading and trailing Unicode white space."""
    return F.regexp_replace(s, r"(?U)^\s+|\s+$", "")


def numeric_text(s: Column) -> Column:
    """A string that reads as a number after trimming, as a double; else null."""
    trimmed = strip_space(s)
    return F.when(trimmed.rlike(NUMERIC_TEXT), trimmed.try_cast("double"))


def field_number(v: Column, path: str) -> Column:
    """A JSON number at ``path``, or a string reading as a number, as a double."""
    f = field(v, path)
    kind = json_type(f)
    return (F.when(kind == "number", F.try_variant_get(f, "$", "double"))
            .when(kind == "string", numeric_text(F.try_variant_get(f, "$", "string"))))


def field_text(v: Column, path: str) -> Column:
    """A string value unchanged, any other non-null value as its JSON text."""
    f = field(v, path)
    kind = json_type(f)
    return (F.when(kind == "string", F.try_variant_get(f, "$", "string"))
            .when(kind.isNotNull() & (kind != "null"), F.to_json(f)))


def all_strings(v: Column) -> Column:
    """Every string value at any depth of a VARIANT, in order; names of members are none."""
    quoted = F.regexp_extract_all(F.to_json(v), F.lit(r'"(?:[^"\\\\]|\\\\.)*+":?'.replace("\\\\", "\\")), 0)
    values = F.filter(quoted, lambda s: ~s.endswith(":"))
    return F.from_json(F.concat(F.lit("["), F.array_join(values, ","), F.lit("]")), "array<string>")


def object_entries(v: Column) -> Column:
    """The top-level members of a JSON object as a map of key to VARIANT.

    Null for anything that is not an object.
    """
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def select_where(df: DataFrame, condition: Column, *columns: Column | str) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    Conditions on parsed JSON are written as a generator over a one-element
    array instead of a filter. The optimizer pushes a filter below the
    projection that parses the text and substitutes the parse into it, so
    every row would be parsed once for the filter and again for the
    projection; a generator is not pushed, so each text is parsed once.
    Filters on plain columns should stay filters, so they reach the scan.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))
