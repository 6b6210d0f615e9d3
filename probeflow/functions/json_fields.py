"""Lenient reads of fields inside JSON text.

A signalling record is schemaless JSON. The jobs read a handful of fields and
must tell apart a missing field, an explicit ``null``, a string, a number, a
boolean, an object and an array, because each job's rules depend on it.

A field is read twice from the (small) text of the object holding it:

* with string leaves, giving the text of each field as written (strings
  unescaped, numbers with their digits, objects and arrays as compact JSON);
* as a variant, giving presence (SQL NULL means missing), explicit null and
  the JSON type.

Spark's parsers accept more than JSON and rewrite numbers (``1.50`` as ``1.5``).
So every number outside strings is first turned into a string behind
:data:`NUMBER_MARK`, which keeps its digits through any parse (mostly only in
records that may hold a number that a parse rewrites, see
:func:`mark_rewritten_numbers`), and the record is parsed strictly, as the first
of two array elements: text after the record would move or break the second.

A large record is scanned once, for its validity and the text of the subtree
the job reads; only that subtree is parsed again. Each step is a separate
projection of named columns, and :func:`materialize` ends the chain, so every
parse runs once per row: a filter on decoded fields is not pushed below it,
where it would parse the record again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^-?[0-9]+\z"
DIGITS_TEXT = r"^[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
NUMBER_MARK = "\u0001"
_END = "_end"

# From one number to the next: anything but digits, minus signs and quotes, and whole strings.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?[0-9]++)?+)(?![\w.+\-])"
)


def mark_numbers(text: Column) -> Column:
    """JSON text with each number as a string that starts with :data:`NUMBER_MARK`."""
    return F.regexp_replace(text, _NEXT_NUMBER, r'$1"\\u0001$2"')


# A number that a parse may rewrite or refuse: with a fraction or exponent, minus zero, or very long.
# Text inside a string can look like one; its record is then marked without need.
_REWRITTEN = r"[:,\[][ \t\r\n]*+-?(?:[0-9]++[.eE]|[0-9]{500}|(?<=-)0)"
# A variant keeps only integers that fit a long or a decimal as written.
_REWRITTEN_IN_VARIANT = _REWRITTEN.replace("{500}", "{19}")


def mark_rewritten_numbers(text: Column, rewritten: str = _REWRITTEN) -> Column:
    """Like :func:`mark_numbers`, but records holding only plain integers stay as they are."""
    return F.when(text.rlike(rewritten), mark_numbers(text)).otherwise(text)


def mark_rewritten_values(text: Column, rewritten: str = _REWRITTEN) -> Column:
    """Like :func:`mark_rewritten_numbers`, and a record that is itself a number is marked too."""
    return F.when(text.rlike(r"^\s*-?[0-9]"), mark_numbers(text)).otherwise(mark_rewritten_numbers(text, rewritten))


def without_mark(text: Column) -> Column:
    """A string as stored, or a marked number as written."""
    return F.when(text.startswith(NUMBER_MARK), F.substring(text, F.lit(2), F.length(text))).otherwise(text)


def strict_elements(text: Column, element: str, end: str) -> Column:
    """Parse JSON ``text`` as the first of two elements; ``end`` is the JSON of the second.

    NULL or another number of elements means that ``text`` is not one JSON value
    of type ``element``.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(f",{end}]")), f"array<{element}>", STRICT)


def struct_of(names: list[str], leaf: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(n, leaf, True) for n in names])


def materialize(df: DataFrame, keep: list[str], exprs: list[Column]) -> DataFrame:
    """Compute ``exprs`` once per row as output columns next to ``keep``.

    The values come out of a one-element ``inline``, which the optimizer
    does not look through: later filters on them stay above it instead of
    being rewritten into (and re-running) the parsing expressions below.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))


def json_type_of(raw: Column, variant: Column) -> Column:
    """'missing', 'null', 'string', 'integer', 'decimal', 'boolean', 'object' or 'array'."""
    schema = F.schema_of_variant(variant)
    text = F.coalesce(raw, F.try_variant_get(variant, "$", "string"))
    return (
        F.when(variant.isNull(), F.lit("missing"))
        .when(F.is_variant_null(variant), F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when((schema == "STRING") & ~text.startswith(NUMBER_MARK), F.lit("string"))
        .when(without_mark(text).rlike(INTEGER_TEXT), F.lit("integer"))
        .otherwise(F.lit("decimal"))
    )


def text_by_type(raw: Column, json_type: Column) -> Column:
    """Text of a value of known JSON type; NULL when missing.

    Strings as stored, numbers as written, booleans 'true'/'false', explicit
    null 'null', objects and arrays the empty string.
    """
    return (
        F.when(json_type == "missing", F.lit(None).cast("string"))
        .when(json_type == "null", F.lit("null"))
        .when(json_type.isin("object", "array"), F.lit(""))
        .otherwise(without_mark(raw))
    )


def long_by_type(raw: Column, json_type: Column) -> Column:
    """Integer value of a value of known JSON type; NULL when missing.

    Numbers and numeric strings give their integer part, true gives 1, any
    other text, explicit null, objects and arrays give 0.
    """
    text = F.trim(without_mark(raw))
    whole = F.regexp_extract(text, r"^[+-]?[0-9]+", 0)
    numeric = F.when(~text.rlike(NUMBER_TEXT), F.lit(0).cast("bigint")).when(
        text.rlike("[eE]"), F.floor(F.abs(text.try_cast("decimal(38,18)"))).try_cast("bigint") * F.when(text.startswith("-"), -1).otherwise(1)
    ).otherwise(whole.try_cast("bigint"))
    return (
        F.when(json_type == "missing", F.lit(None).cast("bigint"))
        .when(json_type.isin("null", "object", "array"), F.lit(0).cast("bigint"))
        .when(json_type == "boolean", F.when(raw == "true", F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
        .otherwise(F.coalesce(numeric, F.lit(0).cast("bigint")))
    )


@dataclass(frozen=True)
class JsonField:
    """A JSON value found at some path: its raw text and its variant."""

    raw: Column
    variant: Column

    @property
    def json_type(self) -> Column:
        return json_type_of(self.raw, self.variant)

    @property
    def text_or_empty(self) -> Column:
        """Text of the value (see :func:`text_by_type`); a missing value reads as ''."""
        return F.coalesce(text_by_type(self.raw, self.json_type), F.lit(""))


def top_level(marked: Column, names: list[str], leaf: str = "string") -> Column:
    """Parse the members ``names`` of a record (see :func:`member` and :func:`validity`)."""
    fields = ", ".join(f"`{name.replace('`', '``')}`: {leaf}" for name in [*names, _END] if name != _END or _END not in names)
    return strict_elements(marked, f"struct<{fields}>", f'{{"{_END}":"1"}}')


def member(top: Column, name: str) -> Column:
    """A member of the record parsed by :func:`top_level`."""
    return F.get(top, 0).getField(name)


def validity(marked: Column, top: Column) -> Column:
    """The record is non-null, non-empty, well-formed JSON.

    ``top`` is the column made by :func:`top_level`. Well-formed top-level
    values other than objects are valid but carry no fields.
    """
    whole = (F.size(top) == 2) & F.get(top, 1).getField(_END).isNotNull()
    other = F.size(strict_elements(marked, "string", '"1"')) == 2
    return F.coalesce(F.when(marked.rlike(r"^\s*\{"), whole).otherwise(other), F.lit(False))


_SEGMENT_INDEX = re.compile(r"^(0|[1-9][0-9]*)$")


def pointer_segments(pointer: str) -> list[str]:
    """Split an RFC 6901 JSON pointer into unescaped reference tokens."""
    if pointer == "":
        return []
    if not pointer.startswith("/"):
        raise ValueError(f"a JSON pointer starts with '/': {pointer!r}")
    return [seg.replace("~1", "/").replace("~0", "~") for seg in pointer[1:].split("/")]


def child_exprs(parent: Column, seg: str, alias: str) -> list[Column]:
    """Raw text and variant (columns ``<alias>_raw``, ``<alias>_var``) of member ``seg``.

    A numeric segment selects an array element or an object member,
    whichever the parent value is.
    """
    raw = F.from_json(parent, struct_of([seg], T.StringType())).getField(seg)
    var = F.from_json(parent, struct_of([seg], T.VariantType())).getField(seg)
    if _SEGMENT_INDEX.match(seg):
        idx = int(seg)
        arr_var = F.from_json(parent, T.ArrayType(T.VariantType()))
        arr_raw = F.from_json(parent, T.ArrayType(T.StringType()))
        raw = F.coalesce(raw, F.get(arr_raw, idx))
        var = F.coalesce(var, F.get(arr_var, idx))
    return [raw.alias(f"{alias}_raw"), var.alias(f"{alias}_var")]


def _pointer_texts_by_text(df: DataFrame, keep: list[str], pointers: list[str], payload: str = "payload") -> DataFrame:
    """Add ``valid_json`` and ``pointer_text_<i>`` for each of ``pointers``.

    One parse of the record serves every pointer: its top level is read
    once for all first segments, and each pointer then descends through the
    (smaller) texts of its own path.
    """
    segs = [pointer_segments(p) for p in pointers]
    firsts = sorted({s[0] for s in segs if s}) or ["eventRecordHeader"]
    singles = sorted({s[0] for s in segs if len(s) == 1})
    cur = df.select(*keep, mark_numbers(F.col(payload)).alias("_marked"))
    cols = [*keep, "_marked", top_level(F.col("_marked"), firsts).alias("_top")]
    if singles:
        cols.append(F.from_json("_marked", struct_of(singles, T.VariantType())).alias("_top_v"))
    cur = cur.select(*cols)
    carried = ["_top_v"] if singles else []
    cur = cur.select(*keep, validity(F.col("_marked"), F.col("_top")).alias("_valid"), "_top", *carried)
    fields: list[JsonField] = []
    names: list[str] = []
    for i, path in enumerate(segs):
        if not path:
            fields.append(JsonField(F.lit(""), F.parse_json(F.lit("{}"))))
            continue
        if len(path) == 1:
            fields.append(JsonField(member(F.col("_top"), path[0]), F.col("_top_v").getField(path[0])))
            continue
        parent = f"_q{i}_0_raw"
        cur = cur.select("*", member(F.col("_top"), path[0]).alias(parent))
        for j, seg in enumerate(path[1:], start=1):
            cur = cur.select("*", *child_exprs(F.col(parent), seg, f"_q{i}_{j}"))
            parent = f"_q{i}_{j}_raw"
        last = len(path) - 1
        fields.append(JsonField(F.col(f"_q{i}_{last}_raw"), F.col(f"_q{i}_{last}_var")))
        names.append(f"_q{i}")
    texts = [F.when(F.col("_valid"), f.text_or_empty).alias(f"pointer_text_{i}") for i, f in enumerate(fields)]
    return materialize(cur, keep, [F.col("_valid").alias("valid_json"), *texts])


_UNSAFE_SEGMENT = re.compile(r"['\\\]\[]")


def with_pointer_texts(df: DataFrame, keep: list[str], pointers: list[str], payload: str = "payload") -> DataFrame:
    """Add ``valid_json`` and ``pointer_text_<i>`` for each of ``pointers``.

    The record is parsed once: its first-level members named by the pointers
    become variants, and each pointer walks its variant (a numeric segment
    is an array index or an object key, whichever the value holds).
    """
    segs = [pointer_segments(p) for p in pointers]
    if any(_UNSAFE_SEGMENT.search(seg) for path in segs for seg in path):
        return _pointer_texts_by_text(df, keep, pointers, payload)
    firsts = sorted({s[0] for s in segs if s}) or ["eventRecordHeader"]
    marked = F.col("_marked")
    cur = df.select(*keep, mark_rewritten_values(F.col(payload), _REWRITTEN_IN_VARIANT).alias("_marked"))
    cur = cur.select(*keep, marked, top_level(marked, firsts, "variant").alias("_top"))
    cur = cur.select(*keep, marked, validity(marked, F.col("_top")).alias("_valid"), "_top")
    texts = []
    for i, path in enumerate(segs):
        if not path:
            texts.append(F.lit(""))
            continue
        name = f"_q{i}"
        first = member(F.col("_top"), path[0])
        if _SEGMENT_INDEX.match(path[0]):
            array = F.try_parse_json(F.when(marked.rlike(r"^\s*\["), marked))
            first = F.coalesce(first, F.try_variant_get(array, f"$[{int(path[0])}]", "variant"))
        cur = cur.select("*", first.alias(name))
        for seg in path[1:]:
            step = F.try_variant_get(F.col(name), f"$['{seg}']", "variant")
            if _SEGMENT_INDEX.match(seg):
                is_array = F.coalesce(F.schema_of_variant(F.col(name)).startswith("ARRAY"), F.lit(False))
                step = F.when(is_array, F.try_variant_get(F.col(name), f"$[{int(seg)}]", "variant")).otherwise(step)
            cur = cur.withColumn(name, step)
        var = F.col(name)
        text = (
            F.when(var.isNull(), F.lit(""))
            .when(F.is_variant_null(var), F.lit("null"))
            .when(F.schema_of_variant(var).rlike("^(OBJECT|ARRAY)"), F.lit(""))
            .otherwise(without_mark(F.try_variant_get(var, "$", "string")))
        )
        texts.append(F.when(F.col("_valid"), text))
    return materialize(
        cur, keep, [F.col("_valid").alias("valid_json"), *[t.alias(f"pointer_text_{i}") for i, t in enumerate(texts)]]
    )


def with_pointer_field(df: DataFrame, keep: list[str], pointer: str, payload: str = "payload") -> DataFrame:
    """Add ``valid_json`` and ``pointer_text`` (text at ``pointer``, '' when missing).

    See :func:`with_pointer_texts`; the record is parsed once.
    """
    out = with_pointer_texts(df, keep, [pointer], payload)
    return out.withColumnRenamed("pointer_text_0", "pointer_text")


def compact_json(payload: Column) -> Column:
    """The record re-serialised without white space outside strings.

    Key order and number text are kept; escaped characters are written out.
    NULL when the text is not JSON. (A string that is itself U+0001 and a number
    would lose its quotes; no record field holds control characters.)
    """
    written = F.regexp_replace(F.get_json_object(mark_rewritten_values(payload), "$"), r"^\x01", "")
    return F.regexp_replace(written, r'"\\u0001(-?[0-9][^"]*)"', "$1")
