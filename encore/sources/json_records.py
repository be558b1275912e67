"""Typed staging of JSON objects held in a text column.

Each non-blank text must be exactly one JSON object. Column *c* of the target table takes the
top-level key named *c* (case-sensitive); a missing key or JSON null gives NULL and other keys
are ignored. Numeric columns accept a JSON number or a string holding a decimal number
(``"39"`` gives 39); an empty string gives NULL. String columns take JSON strings verbatim,
escapes decoded; numbers and booleans there become text. Anything else makes the record bad, and
bad records carry a reason instead of values: ``not_json`` (not exactly one JSON value),
``not_object``, or ``bad_value`` with the first column that fails.

Parsing uses Spark's variant type, so it runs in the JVM with no Python per row. Spark's
parser stops after the first complete JSON value, so trailing text would go unnoticed; each
text is therefore parsed inside an array followed by a sentinel element, and a record is
whole only when the sentinel is the array's second and last element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.tables import TableSpec

# A JSON string no delivered record contains; it marks the end of the parsed text.
_SENTINEL = "\\u0001encore:end-of-record\\u0001"
_SENTINEL_VALUE = "\u0001encore:end-of-record\u0001"

# A decimal number as text; Spark's own conversion would also take "NaN" and "12d".
_DECIMAL = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]')))


def _place(name: str, json_path: str | None) -> str:
    """Where a column's value lies in the parsed text: a key of the record, or a JSONPath
    (``$['a']['b'][1]``, ``$.a``)."""
    if json_path is None:
        return "$[0]['" + name.replace("'", "\\'") + "']"
    if not json_path.startswith("$"):
        raise ValueError(f"a JSONPath starts with '$': {json_path!r}")
    return "$[0]" + json_path[1:]


def _is_whole(v: Column) -> Column:
    """Whether the text was exactly one JSON value."""
    whole = (
        v.isNotNull()
        & (F.try_variant_get(v, "$[1]", "string") == F.lit(_SENTINEL_VALUE))
        & F.try_variant_get(v, "$[2]", "variant").isNull()
    )
    # A missing sentinel compares as NULL; that is not whole either.
    return F.coalesce(whole, F.lit(False))


def _value(raw: Column, dtype: T.DataType) -> Column:
    """One column's raw text as a value of its type, NULL where that fails."""
    if isinstance(dtype, T.StringType):
        return raw
    return F.when(raw.rlike(_DECIMAL), raw.try_cast(dtype)).cast(dtype)


def _is_bad(raw: Column, value: Column, dtype: T.DataType, json_value: Column) -> Column:
    """Whether a column can't take its raw text; ``json_value`` is what the text was read from."""
    if isinstance(dtype, T.StringType):
        # Only text that looks like an object or array is worth a second look at its type.
        looks_nested = raw.startswith("{") | raw.startswith("[")
        return looks_nested & F.schema_of_variant(json_value).rlike("^(OBJECT|ARRAY)")
    return value.isNull() & raw.isNotNull() & (raw != F.lit(""))


def parse_records(
    df: DataFrame,
    text_col: str,
    spec: TableSpec,
    keep: list[str],
    paths: list[str] | None = None,
) -> DataFrame:
    """Parse ``text_col`` of every row into the columns of ``spec``.

    Column *c* takes the top-level key *c*, or, when ``paths`` is given (the JSONPaths form
    of a load), column *i* takes the value at ``paths[i]``; a path count that differs from
    the column count is an error before anything is read.

    Returns ``keep`` columns, the spec's columns, ``reason`` (NULL for a good record, else why
    it cannot be staged; the values of a bad record mean nothing) and ``bad_column``.

    The parse is one expression: each stage binds its result to a lambda variable (a
    ``transform`` over a one-element array), so the text is parsed, each key looked up and each
    value converted once per evaluation. Spark copies the expression into a pushed-down filter and
    so evaluates it twice; where most rows are kept, write them first and filter what was written.
    """
    if paths is not None and len(paths) != len(spec.schema.fields):
        raise ValueError(
            f"{len(paths)} JSONPaths for {len(spec.schema.fields)} columns of {spec.name}"
        )
    fields = spec.schema.fields
    places = {f.name: _place(f.name, paths and paths[i]) for i, f in enumerate(fields)}
    by_name = "struct<" + ",".join(f"`{f.name}`:string" for f in fields) + ">"
    text = F.col(text_col)

    def extract(v: Column) -> Column:
        if paths is None:
            raw = F.try_variant_get(v, "$[0]", by_name)
        else:
            raw = F.struct(*[F.try_variant_get(v, place, "string").alias(c) for c, place in places.items()])
        return F.struct(_is_whole(v).alias("whole"), v.alias("parsed"), raw.alias("raw"))

    def convert(r: Column) -> Column:
        values = [_value(r["raw"][f.name], f.dataType).alias(f.name) for f in fields]
        return F.struct(r.alias("read"), F.struct(*values).alias("values"))

    def find_bad(r: Column) -> Column:
        read, values = r["read"], r["values"]
        names = []
        for f in fields:
            json_value = F.try_variant_get(read["parsed"], places[f.name], "variant")
            bad = _is_bad(read["raw"][f.name], values[f.name], f.dataType, json_value)
            names.append(F.when(bad, F.lit(f.name)))
        is_object = text.rlike(r"^\s*\{")
        return F.struct(
            values.alias("values"),
            F.when(~read["whole"], F.lit("not_json")).when(~is_object, F.lit("not_object")).alias("broken"),
            F.when(read["whole"] & is_object, F.coalesce(*names)).alias("bad_column"),
        )

    def judge(r: Column) -> Column:
        bad_value = F.when(r["bad_column"].isNotNull(), F.lit("bad_value"))
        return F.struct(
            *[r["values"][f.name].alias(f.name) for f in fields],
            F.coalesce(r["broken"], bad_value).alias("reason"),
            r["bad_column"].alias("bad_column"),
        )

    stages = F.array(_wrapped(text))
    for stage in (extract, convert, find_bad, judge):
        stages = F.transform(stages, stage)
    record = stages[0]
    return df.select(*keep, record.alias("_record")).select(*keep, "_record.*")


def is_blank(text_col: str) -> Column:
    """Empty or white-space-only text."""
    return F.col(text_col).rlike(r"^\s*$")


def read_jsonpaths(text: str) -> list[str]:
    """The paths of a JSONPaths document: ``{"jsonpaths": ["$['artist']", ...]}``."""
    import json

    doc = json.loads(text)
    paths = doc.get("jsonpaths") if isinstance(doc, dict) else None
    if not isinstance(paths, list) or not all(isinstance(p, str) for p in paths):
        raise ValueError("a JSONPaths document is an object with a list of path strings")
    return paths
