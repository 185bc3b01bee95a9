"""Declarative record contracts.

A contract names the fields of a record, their types, defaults, input aliases,
constraints and custom rules. It holds no data: the validation operators turn it
into Spark column expressions, so a contract costs nothing until a job runs.

Types accepted by :class:`Field`:

* ``"string"``, ``"bigint"``, ``"double"``, ``"boolean"``
* ``"email"`` and ``"http_url"``: strings with a format check and normalisation
* :class:`Decimal` ``(precision, scale)``: exact decimal with digit limits
* :class:`ListOf` ``(element_type, min_length=...)``: ordered list
* a nested :class:`Contract`: a sub-record
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field
from typing import Any, Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import types as T


class _Missing:
    def __repr__(self) -> str:
        return "MISSING"


MISSING = _Missing()

SCALAR_TYPES = ("string", "bigint", "double", "boolean", "email", "http_url")


@dataclass(frozen=True)
class Decimal:
    """Exact decimal with at most ``precision`` digits, ``scale`` of them decimals."""

    precision: int
    scale: int

    def spark_type(self) -> T.DataType:
        return T.DecimalType(self.precision, self.scale)

    def type_name(self) -> str:
        return f"decimal({self.precision},{self.scale})"


@dataclass(frozen=True)
class ListOf:
    """Ordered list whose elements all have ``element`` type."""

    element: Any
    min_length: int | None = None


@dataclass(frozen=True)
class Rule:
    """A custom check: ``check(value) -> Column[bool]``; false fails with ``message``."""

    check: Callable[[Column], Column]
    message: str


@dataclass(frozen=True)
class Field:
    """One declared field of a contract.

    ``default`` may be a constant or, for generated values, a callable
    ``(column) -> Column``; ``column(name)`` is a kept column of the row, such as its key.
    ``alias`` names the input key read instead of ``name``; ``choices`` lists
    several keys, the first present one wins. ``serialization_alias`` is the
    name used when dumping by alias.
    """

    name: str
    type: Any
    default: Any = MISSING
    nullable: bool = False
    alias: str | None = None
    choices: tuple[str, ...] | None = None
    serialization_alias: str | None = None
    gt: float | None = None
    ge: float | None = None
    lt: float | None = None
    le: float | None = None
    min_length: int | None = None
    max_length: int | None = None
    pattern: str | None = None
    rules: tuple[Rule, ...] = ()
    transform: Callable[[Column], Column] | None = None
    title: str | None = None
    description: str | None = None

    @property
    def required(self) -> bool:
        return self.default is MISSING

    def input_keys(self) -> tuple[str, ...]:
        if self.choices:
            return tuple(self.choices)
        if self.alias:
            return (self.alias,)
        return (self.name,)

    def output_name(self, by_alias: bool = False) -> str:
        if by_alias:
            return self.serialization_alias or self.alias or self.name
        return self.name


@dataclass(frozen=True)
class Computed:
    """A value derived from validated fields; dumped only when ``dump`` is true."""

    name: str
    expr: Callable[[dict[str, Column]], Column]
    dump: bool = True


@dataclass(frozen=True)
class AfterRule:
    """A record-level check over all validated fields, run only on rows without error."""

    check: Callable[[dict[str, Column]], Column]
    message: str
    loc: str = "$"


@dataclass(frozen=True)
class ForbidKeys:
    """A before-rule: any of ``keys`` present in the raw record rejects it.

    Keys are tried in order and only the first failure is reported, with the
    message ``"<key> should not be included"``. Values are never read.
    """

    keys: tuple[str, ...]
    loc: str = "$"

    def message(self, key: str) -> str:
        return f"{key} should not be included"


@dataclass(frozen=True)
class Contract:
    """An ordered set of fields plus record-level policy and rules.

    ``extra`` is the policy for undeclared keys: ``ignore`` drops them, ``forbid``
    reports one ``extra`` error per key, ``allow`` keeps them in ``_extra``.
    ``strict`` rejects values that would need conversion.
    """

    fields: tuple[Field, ...]
    extra: str = "ignore"
    strict: bool = False
    before: tuple[ForbidKeys, ...] = ()
    after: tuple[AfterRule, ...] = ()
    computed: tuple[Computed, ...] = ()
    name: str | None = None

    def __post_init__(self) -> None:
        if self.extra not in ("ignore", "forbid", "allow"):
            raise ValueError(f"unknown extra policy {self.extra!r}")
        names = [f.name for f in self.fields]
        if len(names) != len(set(names)):
            raise ValueError("field names must be unique")

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def accepted_keys(self) -> list[str]:
        keys: list[str] = []
        for f in self.fields:
            for k in f.input_keys():
                if k not in keys:
                    keys.append(k)
        return keys

    def with_options(self, **changes: Any) -> "Contract":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(changes)
        return Contract(**values)

    def select(self, names: Sequence[str]) -> "Contract":
        return self.with_options(fields=tuple(self.field(n) for n in names))


def spark_type(t: Any) -> T.DataType:
    """The Spark type a validated value of contract type ``t`` has."""
    if isinstance(t, str):
        return {
            "string": T.StringType(),
            "email": T.StringType(),
            "http_url": T.StringType(),
            "bigint": T.LongType(),
            "double": T.DoubleType(),
            "boolean": T.BooleanType(),
        }[t]
    if isinstance(t, Decimal):
        return t.spark_type()
    if isinstance(t, ListOf):
        return T.ArrayType(spark_type(t.element), True)
    if isinstance(t, Contract):
        return T.StructType([T.StructField(f.name, spark_type(f.type), True) for f in t.fields])
    raise TypeError(f"unsupported contract type {t!r}")


def type_name(t: Any) -> str:
    """Spark SQL name of the validated type, e.g. ``array<bigint>``."""
    return spark_type(t).simpleString()


def struct_type(contract: Contract) -> T.StructType:
    return spark_type(contract)  # type: ignore[return-value]
