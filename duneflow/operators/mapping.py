"""Declarative column mappings from raw JSON fields to typed columns.

A table spec is an ordered list of (source field, source type, target column,
target type). The source type is informational; values are converted from
the parsed JSON by the target type:

* ``string``: a JSON string unchanged, any other non-null value as its JSON
  text;
* ``double`` (and other numeric types): a JSON number, or a string that reads
  as a number after trimming;
* ``boolean``: a JSON boolean;
* any other Spark DDL type: the VARIANT cast to it, null when that fails.

Missing fields, JSON null and failed conversions give null; unmapped fields
are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, _parse_datatype_string

from duneflow.functions.json import (field, field_boolean, field_number, field_text, is_object,
                                     parse_strict, select_where)
from duneflow.session import configure

NUMERIC_TYPES = ("double", "float", "int", "integer", "bigint", "long", "smallint", "tinyint")


@dataclass(frozen=True)
class ColumnMapping:
    source_name: str
    source_type: str
    target_name: str
    target_type: str


@dataclass(frozen=True)
class TableSpec:
    table_name: str
    columns: tuple[ColumnMapping, ...]

    @property
    def schema(self) -> StructType:
        """The declared schema: target names with target types."""
        return StructType([StructField(c.target_name, _parse_datatype_string(c.target_type), True)
                           for c in self.columns])

    @property
    def source_names(self) -> tuple[str, ...]:
        return tuple(c.source_name for c in self.columns)


def specs_from_rows(rows) -> dict[str, TableSpec]:
    """Table specs from mapping rows (table_name, position, source_name,
    source_type, target_name, target_type), in position order."""
    by_table: dict[str, list] = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append(r)
    return {
        t: TableSpec(t, tuple(ColumnMapping(r["source_name"], r["source_type"], r["target_name"],
                                            r["target_type"])
                              for r in sorted(rs, key=lambda r: r["position"])))
        for t, rs in by_table.items()
    }


def load_specs(mappings: DataFrame) -> dict[str, TableSpec]:
    """Read the mapping table; it holds one row per mapped column.

    The mapping is configuration, a handful of rows per table, so it is read
    into the driver to build each table's select list.
    """
    return specs_from_rows(mappings.distinct().collect())


def json_path(name: str) -> str:
    """A VARIANT path addressing the top-level member ``name``."""
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def written_text(line: Column, name: str) -> Column:
    """The top-level member ``name`` of a JSON line as text, numbers with all their digits."""
    return F.from_json(line, StructType([StructField(name, StringType())]))[name]


def convert(v: Column, mapping: ColumnMapping, line: Column | None = None) -> Column:
    path = json_path(mapping.source_name)
    target = mapping.target_type.strip().lower()
    if target == "string":
        value = field_text(v, path)
        if line is not None:
            # A number parsed as a double may have lost digits: take it from the line.
            inexact = F.coalesce(F.schema_of_variant(field(v, path)) == "DOUBLE", F.lit(False))
            value = F.when(inexact, written_text(line, mapping.source_name)).otherwise(value)
    elif target in NUMERIC_TYPES:
        value = field_number(v, path).try_cast(target)
    elif target == "boolean":
        value = field_boolean(v, path)
    else:
        value = F.try_variant_get(field(v, path), "$", mapping.target_type)
    return value.alias(mapping.target_name)


def apply_mapping(parsed: DataFrame, spec: TableSpec, payload: str = "payload",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One select turning a VARIANT column into the spec's typed columns.

    ``keep`` lists columns of ``parsed`` carried through before the mapped
    ones (for example the line's file and number). Where ``parsed`` still has the
    ``line``, text columns take numbers from it, since parsing rounds long ones.
    """
    v, line = F.col(payload), F.col("line") if "line" in parsed.columns else None
    return parsed.select(*keep, *[convert(v, c, line) for c in spec.columns])


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``payload`` (the parsed object) and ``status`` to each line.

    ``status`` is ``blank`` for empty or white-space lines, ``accepted`` for a
    line that is exactly one JSON object, and ``rejected`` otherwise (invalid
    or truncated JSON, an array or scalar, text after the object).
    """
    configure(lines.sparkSession)
    text = F.col(line)
    blank = F.coalesce(text.rlike(r"^\s*$"), F.lit(True))
    lines = lines.withColumn("payload", parse_strict(text))
    return (lines.withColumn("payload", F.when(~blank & is_object(F.col("payload")), F.col("payload")))
            .withColumn("status", F.when(blank, F.lit("blank"))
                        .when(F.col("payload").isNotNull(), F.lit("accepted"))
                        .otherwise(F.lit("rejected"))))


def accepted_objects(lines: DataFrame, keep: tuple[str, ...], line: str = "line") -> DataFrame:
    """Lines that are exactly one JSON object, as ``keep`` plus ``payload``.

    Each line is parsed once (see :func:`select_where`)."""
    classified = classify_lines(lines, line)
    return select_where(classified, F.col("status") == "accepted", *keep, "payload")
