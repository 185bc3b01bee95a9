"""Contract evaluation: records as a chain of Spark projections.

A contract is a tree: its fields, the fields of nested records, and so on. The
tree is evaluated in steps, and each step is one projection that adds columns:

1. read the raw values, one step per nesting level, with each record's
   before-rules and undeclared keys,
2. convert scalars and validate lists,
3. check constraints and apply defaults,
4. close nested records from the innermost outwards: gather their fields'
   errors, run their after-rules, build their value.

Every intermediate value is a column of its own, so no check stands twice in the
plan and each step stays small enough for generated code. Lists of records run the
same steps over their elements, as a chain of ``transform`` calls.

Per field the order is: resolve the input key, apply the default when missing,
check null, convert, check constraints, run rules, transform. A field stops at its
first failure; every field is evaluated. A before-rule that fails leaves its error
as the only one of that record; after-rules run on records without any error.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field as dc_field
from typing import Any, Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordguard.contract import Contract, Decimal, Field, ListOf, MISSING, spark_type, type_name
from recordguard.functions import checks
from recordguard.functions import errors as E
from recordguard.functions.coerce import decimal_from_typed, decimal_from_variant, from_typed, from_variant, settle_decimal

ERRORS_COL = "_errors"
EXTRA_COL = "_extra"
FIELDS_SET = "_fields_set"
_KEPT = "__keep_"

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# Variant array type names whose elements need no conversion, per element type.
_NATURAL_ARRAY = {"bigint": "BIGINT", "string": "STRING", "boolean": "BOOLEAN"}

Getter = Callable[[str], Column]
Step = Callable[[Getter], dict[str, Column]]


def column(name: str) -> Column:
    return F.col(f"`{name}`")


def variant_path(key: str) -> str:
    if _IDENT.match(key):
        return f"$.{key}"
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


# ---------------------------------------------------------------- steps


class Rows:
    """Steps over the rows of a DataFrame; ``kept`` columns pass through under new names."""

    def __init__(self, df: DataFrame, kept: dict[str, str]):
        self.df = df.select("*", *[F.col(f"`{c}`").alias(name) for c, name in kept.items()])
        self.names = list(kept.values())

    def step(self, make: Step) -> None:
        new = make(column)
        self.df = self.df.select(*self.names, *[c.alias(n) for n, c in new.items()])
        self.names += list(new)


class Elements:
    """Steps over the elements of an array column; each starts as a record with the element as ``name``."""

    def __init__(self, array: Column, name: str):
        self.array = F.transform(array, lambda e: F.struct(e.alias(name)))
        self.names = [name]

    def step(self, make: Step) -> None:
        def project(e: Column) -> Column:
            new = make(lambda name: e[name])
            seen.extend(new)
            return F.struct(*[e[n].alias(n) for n in self.names], *[c.alias(n) for n, c in new.items()])

        seen: list[str] = []
        self.array = F.transform(self.array, project)
        self.names += seen


# ---------------------------------------------------------------- the tree


@dataclass
class Node:
    """A field at its place in the tree. Its columns are named by ``id``.

    ``x`` raw value, ``s`` its JSON type name, ``p`` present, ``n`` null, ``v``
    validated value, ``e`` errors; a record also has ``b``, the error of its
    before-rules, and ``k``, its undeclared keys. ``dtype`` is None for JSON.
    """

    field: Field
    id: str
    path: str
    dtype: T.DataType | None
    present: bool = True
    element: bool = False
    children: list["Node"] = dc_field(default_factory=list)

    def __getattr__(self, name: str) -> str:
        if len(name) == 1:
            return f"__{name}{self.id}"
        raise AttributeError(name)

    @property
    def is_record(self) -> bool:
        return isinstance(self.field.type, Contract)

    @property
    def is_list(self) -> bool:
        return isinstance(self.field.type, ListOf)

    @property
    def is_decimal(self) -> bool:
        return isinstance(self.field.type, Decimal) and not isinstance(self.dtype, T.NullType)

    @property
    def natural(self) -> str | None:
        """For lists in JSON: the type name of an array that needs no conversion."""
        element = self.field.type.element
        return _NATURAL_ARRAY.get(element) if isinstance(element, str) and self.dtype is None else None


@dataclass(frozen=True)
class Source:
    """Where a record's raw values come from.

    Typed input has a ``schema`` and ``get``, JSON input a variant column.
    ``open_names`` are the typed columns that belong to the record; ``undeclared``
    names the undeclared keys where they were gathered already. ``texts`` maps the
    keys of JSON input to their text. With ``null_as_missing`` a null in a typed
    column counts as not supplied.
    """

    schema: T.StructType | None = None
    get: Getter | None = None
    variant: Column | None = None
    open_names: tuple[str, ...] = ()
    undeclared: Column | None = None
    texts: Column | None = None
    null_as_missing: bool = False

    @property
    def types(self) -> dict[str, T.DataType]:
        return {f.name: f.dataType for f in self.schema.fields} if self.schema is not None else {}

    def value(self, f: Field) -> Column:
        """The first supplied of the field's input keys."""
        if self.schema is None:
            found = [F.try_variant_get(self.variant, variant_path(k), "variant") for k in f.input_keys()]
        else:
            found = [self.get(k) for k in f.input_keys() if k in self.types]
            if not self.null_as_missing:
                found = found[:1]
        return F.coalesce(*found) if len(found) > 1 else (found or [F.lit(None)])[0]

    def has(self, key: str) -> Column:
        if self.schema is None:
            return F.try_variant_get(self.variant, variant_path(key), "variant").isNotNull()
        if key not in self.types:
            return F.lit(False)
        return self.get(key).isNotNull() if self.null_as_missing else F.lit(True)

    def keys(self) -> Column:
        if self.schema is None:
            return F.coalesce(F.map_keys(self.variant.try_cast("map<string,variant>")), F.array().cast("array<string>"))
        return F.array(*[F.lit(n) for n in self.open_names]).cast("array<string>")


def before_rules(source: Source, contract: Contract, path: str = "") -> Column:
    """First failing before-rule as a nullable error struct; values are never read."""
    chain = None
    for rule in contract.before:
        for key in rule.keys:
            err = E.error(_rule_path(path, rule.loc), "rule", rule.message(key))
            chain = F.when(source.has(key), err) if chain is None else chain.when(source.has(key), err)
    return E.no_error() if chain is None else chain.otherwise(E.no_error())


def extra_keys(source: Source, contract: Contract) -> Column:
    """Undeclared input keys, sorted."""
    if source.undeclared is not None:
        return F.array_sort(source.undeclared)
    accepted = F.array(*[F.lit(k) for k in contract.accepted_keys()]).cast("array<string>")
    return F.array_sort(F.array_except(source.keys(), accepted))


def extra_values(source: Source, contract: Contract) -> Column:
    """Undeclared keys with their values as text: strings decoded, other JSON values as their JSON text."""
    accepted = contract.accepted_keys()
    if source.texts is not None:
        found = F.map_filter(source.texts, lambda k, v: ~k.isin(*accepted))
    else:
        found = F.create_map(*[c for n in source.open_names if n not in accepted for c in (F.lit(n), source.get(n).cast("string"))])
    return F.coalesce(found.cast("map<string,string>"), F.create_map().cast("map<string,string>"))


def _join(path: str, name: str) -> str:
    return f"{path}.{name}" if path else name


def _rule_path(path: str, loc: str) -> str:
    """A record rule names the record itself by ``$``: at the top the whole record, else its path."""
    if loc == "$":
        return path or "$"
    return _join(path, loc)


def _nodes(contract: Contract, source: Source, parent: str, path: str) -> list[Node]:
    out = []
    for i, f in enumerate(contract.fields):
        dtype = None
        present = True
        if source.schema is not None:
            known = [source.types[k] for k in f.input_keys() if k in source.types]
            present = bool(known)
            if len({type(t) for t in known}) > 1:
                raise TypeError(f"the input keys of {f.name} must have one type")
            dtype = known[0] if known else T.NullType()
        out.append(Node(f, f"{parent}{i}_", _join(path, f.name), dtype, present))
    return out


def _inner_source(node: Node, get: Getter, null_as_missing: bool) -> Source:
    if node.dtype is None:
        return Source(variant=get(node.x))
    if isinstance(node.dtype, T.StructType):
        value = get(node.x)
        names = tuple(f.name for f in node.dtype.fields)
        return Source(schema=node.dtype, get=value.getField, open_names=names, null_as_missing=null_as_missing)
    return Source(schema=T.StructType([]), get=get)


def _record_columns(source: Source, contract: Contract, node_b: str, node_k: str, path: str) -> dict[str, Column]:
    out = {}
    if contract.before:
        out[node_b] = before_rules(source, contract, path)
    if contract.extra == "forbid":
        out[node_k] = extra_keys(source, contract)
    return out


# ---------------------------------------------------------------- evaluation


def _describe(t: Any) -> str:
    if isinstance(t, str):
        return {"bigint": "integer", "double": "number", "boolean": "boolean"}.get(t, "string")
    if isinstance(t, Decimal):
        return t.type_name()
    return "list" if isinstance(t, ListOf) else "object"


def _fmt(x: Any) -> str:
    return str(int(x)) if isinstance(x, float) and x.is_integer() else str(x)


def _default(f: Field) -> Column:
    d = f.default
    if d is MISSING or d is None:
        value = F.lit(None)
    elif callable(d):
        value = d(lambda name: column(_KEPT + name))
    elif isinstance(d, list):
        value = F.array(*[F.lit(x) for x in d])
    else:
        value = F.lit(d)
    return value.cast(spark_type(f.type))


def _supplied(node: Node, get: Getter, kind_ok: Column | None = None) -> Column:
    """Start of a field's checks: missing, null, and the kind of a record or list."""
    f, loc = node.field, node.path
    chain = F.when(~get(node.p), E.error(loc, "missing", E.message("missing")) if f.required else E.no_error())
    chain = chain.when(get(node.n), E.no_error() if f.nullable else E.error(loc, "null", E.message("null")))
    if kind_ok is not None:
        chain = chain.when(~kind_ok, E.error(loc, "type", E.message("type", _describe(f.type))))
    return chain


def _constraints(f: Field, value: Column) -> list[tuple[Column, str, str]]:
    """(failure condition, code, message) for the constraints of a scalar field."""
    t = f.type
    out: list[tuple[Column, str, str]] = []
    for code in ("gt", "ge", "lt", "le"):
        bound = getattr(f, code)
        if bound is not None:
            failed = checks.range_code(value, **{code: bound}, is_float=t == "double").isNotNull()
            out.append((failed, code, E.message(code, _fmt(bound))))
    n = F.char_length(value)
    if f.min_length is not None:
        out.append((n < F.lit(f.min_length), "min_length", E.message("min_length", f"{f.min_length} characters")))
    if f.max_length is not None:
        out.append((n > F.lit(f.max_length), "max_length", E.message("max_length", f"{f.max_length} characters")))
    if f.pattern is not None:
        out.append((~checks.matches(value, f.pattern), "pattern", E.message("pattern", f.pattern)))
    if t == "email":
        out.append((~checks.email_ok(value), "email", E.message("email")))
    if t == "http_url":
        out.append((~checks.url_ok(value), "url", E.message("url")))
    return out + [(~rule.check(value), "rule", rule.message) for rule in f.rules]


def _output(f: Field, value: Column) -> Column:
    if f.type == "email":
        value = checks.email_normalise(value)
    if f.type == "http_url":
        value = checks.url_normalise(value)
    return f.transform(value) if f.transform is not None else value


def _converted(node: Node, get: Getter, strict: bool) -> dict[str, Column]:
    """Converted value ``w`` of a scalar; for decimals its text, and ``a``: is such a value accepted at all."""
    t, x = node.field.type, get(node.x)
    if isinstance(node.dtype, T.NullType):
        return {node.w: F.lit(None).cast(spark_type(t))}
    if isinstance(t, Decimal):
        w, accepted = decimal_from_variant(x, get(node.s), strict) if node.dtype is None else decimal_from_typed(x, node.dtype, strict)
        return {node.w: w, node.a: accepted}
    value = from_variant(x, get(node.s), t, strict) if node.dtype is None else from_typed(x, node.dtype, t, strict)
    return {node.w: value}


def _digits(node: Node, get: Getter) -> dict[str, Column]:
    """The parts of a decimal's text."""
    return dict(zip((node.d, node.g, node.j), checks.decimal_parts(get(node.w)))) if node.is_decimal else {}


def _settled(node: Node, get: Getter) -> dict[str, Column]:
    """``c``, why a conversion failed, and ``o``, the converted value."""
    if node.is_decimal:
        value, code = settle_decimal(get(node.w), get(node.a), [get(c) for c in (node.d, node.g, node.j)], node.field.type)
    else:
        value, code = get(node.w), F.when(get(node.w).isNull(), F.lit("type"))
    return {node.o: value, node.c: code}


def _checked(node: Node, get: Getter) -> dict[str, Column]:
    """First failed check of a scalar ``f``, and its output value ``u``."""
    f, t, code = node.field, node.field.type, get(node.c)
    message = F.lit(E.message("type", _describe(t)))
    if isinstance(t, Decimal):
        message = (
            F.when(code == "type", message)
            .when(code == "decimal_places", F.lit(E.message("decimal_places", str(t.scale))))
            .otherwise(F.lit(E.message("decimal_digits", str(t.precision))))
        )
    chain = _supplied(node, get).when(code.isNotNull(), E.error(node.path, code, message))
    for failed, c, text in _constraints(f, get(node.o)):
        chain = chain.when(failed, E.error(node.path, c, text))
    return {node.f: chain.otherwise(E.no_error()), node.u: _output(f, get(node.o))}


def _whole(node: Node, get: Getter) -> dict[str, Column]:
    """``q``: a JSON array already of the element type and without nulls, read in one cast."""
    if not node.natural:
        return {}
    array = F.when(get(node.s) == F.lit(f"ARRAY<{node.natural}>"), F.try_variant_get(get(node.x), "$", f"array<{node.natural.lower()}>"))
    return {node.q: F.when(F.forall(array, lambda e: e.isNotNull()), array)}


def _elements(node: Node, get: Getter, strict: bool, null_as_missing: bool) -> dict[str, Column]:
    """``r``: the other lists' elements, each a ``struct<v, e>`` of value and errors."""
    x = get(node.x)
    if node.dtype is None:
        array, dtype = F.try_variant_get(x, "$", "array<variant>"), None
    elif isinstance(node.dtype, T.ArrayType):
        array, dtype = x, node.dtype.elementType
    else:
        array, dtype = F.lit(None).cast(T.ArrayType(T.NullType())), T.NullType()
    if node.natural:
        array = F.when(get(node.q).isNull(), array)
    element = Node(Field("", node.field.type.element), f"{node.id}e", "", dtype, element=True)
    elements = Elements(array, element.x)
    evaluate(elements, [element], strict, null_as_missing)

    def place(e: Column, i: Column) -> Column:
        base = F.concat(F.lit(_join(node.path, "")), i.cast("string"))

        def moved(err: Column) -> Column:
            loc = F.when(err["loc"].isin("", "$"), base).otherwise(F.concat(base, F.lit("."), err["loc"]))
            return E.error(loc, err["code"], err["msg"])

        return F.struct(e[element.v].alias("v"), F.transform(e[element.e], moved).alias("e"))

    return {node.r: F.transform(elements.array, place)}


def _list_errors(node: Node, get: Getter) -> dict[str, Column]:
    """Errors ``h`` of the list as such and ``i`` of its length and elements."""
    t = node.field.type
    kind_ok = get(node.s).startswith("ARRAY") if node.dtype is None else F.lit(isinstance(node.dtype, (T.ArrayType, T.NullType)))
    errors = F.coalesce(F.flatten(F.transform(get(node.r), lambda r: r["e"])), E.no_errors())
    if t.min_length is not None:
        size = F.array_size(get(node.r))
        size = F.coalesce(F.array_size(get(node.q)), size) if node.natural else size
        short = E.error(node.path, "min_length", E.message("min_length", f"{t.min_length} items"))
        errors = F.concat(errors, E.one(F.when(size < F.lit(t.min_length), short)))
    return {node.h: E.one(_supplied(node, get, kind_ok).otherwise(E.no_error())), node.i: errors}


def _list_value(node: Node, get: Getter) -> dict[str, Column]:
    absent = ~get(node.p) | get(node.n) | (F.size(get(node.h)) > 0)
    value = F.transform(get(node.r), lambda r: r["v"])
    value = F.coalesce(get(node.q), value) if node.natural else value
    value = F.when(~get(node.p), _default(node.field)).when(~absent & (F.size(get(node.i)) == 0), value)
    return {node.e: F.when(absent, get(node.h)).otherwise(get(node.i)), node.v: value.cast(spark_type(node.field.type))}


def record_errors(contract: Contract, fields: list[Node], get: Getter, b: str, k: str, path: str) -> Column:
    """Errors of a record's before-rules, or else of its fields and undeclared keys."""
    errors = E.concat_errors([get(n.e) for n in fields])
    if contract.extra == "forbid":
        undeclared = F.transform(get(k), lambda key: E.error(F.concat(F.lit(_join(path, "")), key), "extra", E.message("extra")))
        errors = F.concat(errors, undeclared)
    if contract.before:
        errors = F.when(get(b).isNotNull(), F.array(get(b))).otherwise(errors)
    return errors


def after_rules(contract: Contract, values: dict[str, Column], errors: Column, path: str) -> Column:
    """``errors``, or the first failing after-rule where there are none."""
    chain = None
    for rule in contract.after:
        failed = ~F.coalesce(rule.check(values), F.lit(False))
        err = F.array(E.error(_rule_path(path, rule.loc), "rule", rule.message))
        chain = F.when(failed, err) if chain is None else chain.when(failed, err)
    return errors if chain is None else F.when(F.size(errors) > 0, errors).otherwise(chain.otherwise(E.no_errors()))


def _read(nodes: list[Node], get: Getter, null_as_missing: bool) -> dict[str, Column]:
    """Presence, null and JSON type of ``nodes``; the raw values of the fields of those that are records."""
    out = {}
    for n in nodes:
        x = get(n.x)
        if n.dtype is None:
            is_null = F.coalesce(F.is_variant_null(x), F.lit(False))
            out |= {n.s: F.schema_of_variant(x), n.p: F.lit(True) if n.element else x.isNotNull()}
            out |= {n.n: x.isNull() | is_null if n.element else is_null}
        elif null_as_missing and not n.element:
            out |= {n.p: x.isNotNull(), n.n: F.lit(False)}
        else:
            out |= {n.p: F.lit(n.present), n.n: x.isNull() if n.present else F.lit(False)}
        if n.is_record:
            source = _inner_source(n, get, null_as_missing)
            n.children = _nodes(n.field.type, source, n.id, n.path)
            out |= {c.x: source.value(c.field) for c in n.children}
            out |= _record_columns(source, n.field.type, n.b, n.k, n.path)
    return out


def evaluate(stage: Rows | Elements, top: list[Node], strict: bool, null_as_missing: bool = False) -> None:
    """Validate ``top``, whose raw values ``x`` are columns, in steps; afterwards ``v`` and ``e`` are."""
    levels, level = [], top
    while level:
        stage.step(lambda get: _read(level, get, null_as_missing))
        levels.append(level)
        level = [c for n in level for c in n.children]
    nodes = [n for level in levels for n in level]
    scalars = [n for n in nodes if not n.is_record and not n.is_list]
    lists = [n for n in nodes if n.is_list]

    def step(*parts: tuple[Callable[[Node, Getter], dict[str, Column]], list[Node]]) -> None:
        stage.step(lambda get: {name: c for make, found in parts for n in found for name, c in make(n, get).items()})

    step((lambda n, get: _converted(n, get, strict), scalars), (_whole, lists))
    step((_digits, scalars), (lambda n, get: _elements(n, get, strict, null_as_missing), lists))
    step((_settled, scalars), (_list_errors, lists))
    step((_checked, scalars), (_list_value, lists))
    step((_scalar_value, scalars))
    for level in reversed(levels):
        records = [n for n in level if n.is_record]
        if records:
            step((_gathered, records))
            step((_ruled, records))
            step((_built, records))


def _scalar_value(node: Node, get: Getter) -> dict[str, Column]:
    value = F.when(~get(node.p), _default(node.field)).when(get(node.f).isNull(), get(node.u))
    return {node.e: E.one(get(node.f)), node.v: value.cast(spark_type(node.field.type))}


def _gathered(node: Node, get: Getter) -> dict[str, Column]:
    if node.dtype is None:
        kind_ok = get(node.s).startswith("OBJECT")
    else:
        kind_ok = F.lit(isinstance(node.dtype, (T.StructType, T.NullType)))
    header = _supplied(node, get, kind_ok).otherwise(E.no_error())
    return {node.h: E.one(header), node.i: record_errors(node.field.type, node.children, get, node.b, node.k, node.path)}


def _ruled(node: Node, get: Getter) -> dict[str, Column]:
    values = {c.field.name: get(c.v) for c in node.children}
    absent = ~get(node.p) | get(node.n) | (F.size(get(node.h)) > 0)
    return {node.e: F.when(absent, get(node.h)).otherwise(after_rules(node.field.type, values, get(node.i), node.path))}


def _built(node: Node, get: Getter) -> dict[str, Column]:
    struct = F.struct(*[get(c.v).alias(c.field.name) for c in node.children])
    value = F.when(~get(node.p), _default(node.field)).when(~get(node.n) & (F.size(get(node.e)) == 0), struct)
    return {node.v: value.cast(spark_type(node.field.type))}


def apply_contract(
    df: DataFrame, source: Source, contract: Contract, keep: Sequence[str], strict: bool | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Validate every row of ``df`` as ``source`` describes it.

    Returns ``keep`` + ``carry`` columns, the declared fields, computed columns,
    ``_fields_set``, ``_extra`` (allow policy) and ``_errors``. A kept column named
    like a field passes through as input; the field's validated value is then not
    output (a check-only use of the contract).
    """
    strict = contract.strict if strict is None else strict
    kept = [*keep, *carry]
    stage = Rows(df, {c: _KEPT + c for c in kept})
    fields = _nodes(contract, source, "", "")
    allow = {"__extra": extra_values(source, contract)} if contract.extra == "allow" else {}
    stage.step(lambda get: {n.x: source.value(n.field) for n in fields} | _record_columns(source, contract, "__before", "__undeclared", "") | allow)
    evaluate(stage, fields, strict, source.null_as_missing)

    def gathered(get: Getter) -> dict[str, Column]:
        none = F.array().cast("array<string>")
        supplied = E.concat_errors([F.when(get(n.p), F.array(F.lit(n.field.name))).otherwise(none) for n in fields])
        passed = get("__before").isNull() if contract.before else F.lit(True)
        values = {f"__value_{n.field.name}": F.when(passed, get(n.v)) if contract.before else get(n.v) for n in fields}
        return {"__gathered": record_errors(contract, fields, get, "__before", "__undeclared", ""), FIELDS_SET: supplied, **values}

    stage.step(gathered)
    values = {f.name: column(f"__value_{f.name}") for f in contract.fields}
    stage.step(lambda get: {ERRORS_COL: after_rules(contract, values, get("__gathered"), "")})
    valid = F.size(ERRORS_COL) == 0
    return stage.df.select(
        *[column(_KEPT + c).alias(c) for c in kept],
        *[v.alias(name) for name, v in values.items() if name not in kept],
        *[F.when(valid, c.expr(values)).alias(c.name) for c in contract.computed],
        FIELDS_SET,
        *([column("__extra").alias(EXTRA_COL)] if allow else []),
        ERRORS_COL,
    )


def apply_type(df: DataFrame, name: str, type_: Any, keep: Sequence[str], strict: bool) -> DataFrame:
    """Validate column ``name`` against a bare type; paths start inside the value, ``$`` is the value itself."""
    stage = Rows(df, {c: _KEPT + c for c in keep})
    node = Node(Field(name, type_), "0_", "", df.schema[name].dataType)
    stage.step(lambda get: {node.x: column(name)})
    evaluate(stage, [node], strict)
    whole = F.transform(column(node.e), lambda e: E.error(F.when(e["loc"] == "", "$").otherwise(e["loc"]), e["code"], e["msg"]))
    return stage.df.select(*[column(_KEPT + c).alias(c) for c in keep], column(node.v).alias(name), whole.alias(ERRORS_COL))


__all__ = ["Source", "apply_contract", "apply_type", "before_rules", "type_name", "variant_path"]
