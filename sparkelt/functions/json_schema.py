"""Validate and coerce JSON text against a nested schema, as native expressions.

``from_json`` is not a validator: it ignores missing fields and silently
turns mistyped values into nulls or strings. Here the text is parsed once
into a VARIANT, every field of the schema is extracted once into its own
column, and the checks and coercions read those columns. The work stays in
the JVM and each projection stays small enough for whole-stage code
generation.

Schema notation: a dict maps field names to a leaf kind (``INTEGER``,
``NUMBER``, ``TEXT``), a nested dict (an object) or a one-element list
holding the item schema (a list of objects with leaf fields).

Rules:

* integer leaves accept JSON integers, numbers with no fractional part
  (70.0) and digit text ("70"); 70.5 fails;
* number leaves accept any JSON number and numeric text;
* text leaves accept only JSON strings;
* extra keys are ignored; a missing or null field fails with its dotted
  path; a parent that is missing or not an object fails alone (its fields
  are not reported); a list item that is not an object fails as
  ``path[i]``, an item field as ``path[i].field``; text that is not exactly
  one JSON object fails as ``$``, so also an object with anything but white
  space after it. Of a repeated key the last value counts. Paths are distinct
  and sorted by code point.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

INTEGER = "integer"
NUMBER = "number"
TEXT = "text"

_INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INTEGER_TEXT = r"^\s*[+-]?\d+(\.0*)?\s*$"
_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

_SPARK_TYPES = {INTEGER: "bigint", NUMBER: "double", TEXT: "string"}


def spark_type(kind: str) -> str:
    """Spark SQL type of a coerced leaf."""
    return _SPARK_TYPES[kind]


def leaf_paths(schema: Mapping, prefix: str = "") -> list[tuple[str, str]]:
    """(dotted path, kind) of every scalar leaf outside lists, in schema order."""
    out: list[tuple[str, str]] = []
    for key, kind in schema.items():
        if isinstance(kind, str):
            out.append((prefix + key, kind))
        elif isinstance(kind, Mapping):
            out.extend(leaf_paths(kind, prefix + key + "."))
    return out


# -- SQL text of the checks -------------------------------------------------------
#
# The checks are generated as SQL expression text and handed to Spark in a
# few projections; building them as Column objects would cost thousands of
# round trips between Python and the JVM for one plan.

_KEY = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_INTEGRAL_SQL = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _numeric(t: str) -> str:
    return f"({t} IN {_INTEGRAL_SQL} OR startswith({t}, 'DECIMAL') OR {t} IN ('DOUBLE', 'FLOAT'))"


def _facts_sql(x: str) -> str:
    """Struct of type name, text, double and bigint readings of variant ``x``.

    Numeric readings are taken only from numeric variants: a failed
    ``try_`` cast costs an exception per row.
    """
    t = f"schema_of_variant({x})"
    return (
        f"named_struct('t', {t}, "
        f"'s', CASE WHEN {t} = 'STRING' THEN try_variant_get({x}, '$', 'string') END, "
        f"'d', CASE WHEN {_numeric(t)} THEN try_variant_get({x}, '$', 'double') END, "
        f"'l', CASE WHEN {t} IN {_INTEGRAL_SQL} OR startswith({t}, 'DECIMAL') "
        f"THEN try_variant_get({x}, '$', 'bigint') "
        f"WHEN {t} IN ('DOUBLE', 'FLOAT') THEN try_cast(try_variant_get({x}, '$', 'double') AS BIGINT) END)"
    )


def _digits_sql(s: str) -> str:
    return f"regexp_extract({s}, {_lit(r'^\s*([+-]?\d+)')}, 1)"


def _leaf_ok_sql(f: str, kind: str) -> str:
    t, s, d = f"{f}.t", f"{f}.s", f"{f}.d"
    if kind == TEXT:
        ok = f"{t} = 'STRING'"
    elif kind == NUMBER:
        ok = f"({_numeric(t)} OR ({t} = 'STRING' AND {s} RLIKE {_lit(_NUMBER_TEXT)}))"
    elif kind == INTEGER:
        ok = (
            # A whole number beyond 64 bits has no value, so it is not valid.
            f"((({t} IN {_INTEGRAL_SQL} OR ({_numeric(t)} AND {d} = floor({d}))) AND {f}.l IS NOT NULL) "
            f"OR ({t} = 'STRING' AND {s} RLIKE {_lit(_INTEGER_TEXT)} AND try_cast({_digits_sql(s)} AS BIGINT) IS NOT NULL))"
        )
    else:
        raise ValueError(f"unknown leaf kind {kind!r}")
    return f"coalesce({ok}, false)"


def _leaf_value_sql(f: str, kind: str) -> str:
    t, s = f"{f}.t", f"{f}.s"
    if kind == TEXT:
        return s
    if kind == NUMBER:
        return f"CASE WHEN {t} = 'STRING' THEN try_cast(trim({s}) AS DOUBLE) ELSE {f}.d END"
    return f"CASE WHEN {t} = 'STRING' THEN try_cast({_digits_sql(s)} AS BIGINT) ELSE {f}.l END"


def _is_object_sql(x: str) -> str:
    return f"coalesce(try_variant_get({x}, '$', 'map<string,variant>') IS NOT NULL, false)"


# -- schema walk ---------------------------------------------------------------------


@dataclass
class _Node:
    path: str
    key: str
    kind: object
    parent: str  # name of the column holding the parent variant
    column: str = ""
    children: list = field(default_factory=list)


def _plan(schema: Mapping, parent: str, prefix: str, counter: list[int]) -> list[_Node]:
    nodes = []
    for key, kind in schema.items():
        if not _KEY.match(key):
            raise ValueError(f"unsupported field name {key!r}")
        counter[0] += 1
        node = _Node(prefix + key, key, kind, parent, f"__j{counter[0]}")
        if isinstance(kind, Mapping):
            node.children = _plan(kind, node.column, node.path + ".", counter)
        elif isinstance(kind, list):
            if not (len(kind) == 1 and isinstance(kind[0], Mapping)
                    and all(isinstance(v, str) for v in kind[0].values())):
                raise ValueError(f"{node.path}: a list must hold one object of leaf fields")
            for k in kind[0]:
                if not _KEY.match(k):
                    raise ValueError(f"unsupported field name {k!r}")
        elif kind not in _SPARK_TYPES:
            raise ValueError(f"{node.path}: unknown kind {kind!r}")
        nodes.append(node)
    return nodes


def _levels(nodes: list[_Node]) -> list[list[_Node]]:
    levels, current = [], nodes
    while current:
        levels.append(current)
        current = [c for n in current for c in n.children]
    return levels


def _items_facts_sql(node: _Node) -> str:
    fields = ", ".join(
        f"'{k}', {_facts_sql(f'try_variant_get(it, {_lit("$." + k)}, ' + chr(39) + 'variant' + chr(39) + ')')}"
        for k in node.kind[0]
    )
    arr = f"try_variant_get({node.column}, '$', 'array<variant>')"
    return f"transform({arr}, it -> named_struct('o', {_is_object_sql('it')}, {fields}))"


def _errors_and_value_sql(node: _Node) -> tuple[str, str]:
    kind = node.kind
    if isinstance(kind, str):
        f = node.column + "_f"
        err = f"array(CASE WHEN NOT {_leaf_ok_sql(f, kind)} THEN {_lit(node.path)} END)"
        return err, _leaf_value_sql(f, kind)
    if isinstance(kind, Mapping):
        subs = [_errors_and_value_sql(c) for c in node.children]
        inner = "flatten(array(" + ", ".join(e for e, _ in subs) + "))"
        err = f"CASE WHEN NOT {node.column}_o THEN array({_lit(node.path)}) ELSE {inner} END"
        value = "named_struct(" + ", ".join(
            f"'{c.key}', {v}" for (_, v), c in zip(subs, node.children)
        ) + ")"
        return err, value
    item_schema = kind[0]
    items = node.column + "_i"
    at = f"concat({_lit(node.path + '[')}, CAST(i AS STRING), ']')"
    parts = ", ".join(
        f"CASE WHEN NOT {_leaf_ok_sql('it.' + k, kk)} THEN concat({at}, {_lit('.' + k)}) END"
        for k, kk in item_schema.items()
    )
    item_err = f"CASE WHEN NOT it.o THEN array({at}) ELSE array({parts}) END"
    err = (
        f"CASE WHEN {items} IS NULL THEN array({_lit(node.path)}) "
        f"ELSE flatten(transform({items}, (it, i) -> {item_err})) END"
    )
    item_value = "named_struct(" + ", ".join(
        f"'{k}', {_leaf_value_sql('it.' + k, kk)}" for k, kk in item_schema.items()
    ) + ")"
    return err, f"transform({items}, it -> {item_value})"


def with_validation(df: DataFrame, text: str, schema: Mapping, out: str = "check") -> DataFrame:
    """Add struct column ``out`` = ``(valid, errors, value)`` for JSON ``text``.

    ``errors`` is the sorted list of failing paths; ``value`` holds the
    coerced fields and is meaningful only when ``valid``.
    """
    keep = [f"`{c}`" for c in df.columns]
    root = "__j0"
    nodes = _plan(schema, root, "", [0])
    # The parser stops after the first value and ignores what follows it. In a
    # list closed by the text's own hash, anything that follows moves the hash
    # away from the second place.
    mark = f"CAST(xxhash64(`{text}`) AS STRING)"
    work = df.selectExpr(*keep, f"try_parse_json(concat('[', `{text}`, ',\"', {mark}, '\"]')) AS {root}_w")
    alone = f"try_variant_get({root}_w, '$[1]', 'string') = {mark}"
    work = work.selectExpr(*keep, f"CASE WHEN {alone} THEN try_variant_get({root}_w, '$[0]', 'variant') END AS {root}")
    # Extract each field's variant once, one nesting level per projection.
    levels = _levels(nodes)
    for level in levels:
        work = work.selectExpr(
            "*",
            *[f"try_variant_get({n.parent}, {_lit('$.' + n.key)}, 'variant') AS {n.column}" for n in level],
        )
    facts = [f"{_is_object_sql(root)} AS {root}_o"]
    for n in (n for level in levels for n in level):
        if isinstance(n.kind, str):
            facts.append(f"{_facts_sql(n.column)} AS {n.column}_f")
        elif isinstance(n.kind, Mapping):
            facts.append(f"{_is_object_sql(n.column)} AS {n.column}_o")
        else:
            facts.append(f"{_items_facts_sql(n)} AS {n.column}_i")
    work = work.selectExpr("*", *facts)
    parts = [_errors_and_value_sql(n) for n in nodes]
    all_errors = "flatten(array(" + ", ".join(e for e, _ in parts) + "))"
    errors = (
        f"CASE WHEN NOT {root}_o THEN array('$') "
        f"ELSE array_sort(array_distinct(array_compact({all_errors}))) END"
    )
    value = "named_struct(" + ", ".join(f"'{n.key}', {v}" for (_, v), n in zip(parts, nodes)) + ")"
    checked = work.selectExpr(*keep, f"{errors} AS __errors", f"{value} AS __value")
    return checked.selectExpr(
        *keep,
        f"named_struct('valid', size(__errors) = 0, 'errors', __errors, 'value', __value) AS `{out}`",
    )
