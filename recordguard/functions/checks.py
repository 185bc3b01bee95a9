"""Constraint predicates and normalisations as built-in Spark expressions.

Each ``*_code`` function returns a nullable string column: the error code of
the first failed constraint, or null when the value passes (or is null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format patterns (Java regex syntax). The e-mail and URL patterns cover ASCII
# addresses only; they are format checks, not full RFC parsers.
EMAIL_PATTERN = (
    r"^[A-Za-z0-9_%+'-]+(\.[A-Za-z0-9_%+'-]+)*@([A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z]{2,}\z"
)
EMAIL_MAX_LENGTH = 254
URL_PATTERN = r"(?i)^(https?)://([a-z0-9]([a-z0-9.-]*[a-z0-9])?)(:[0-9]{1,5})?([/?#][^ \t\r\n]*)?\z"

# Python-style \w: Unicode letters and numbers plus underscore.
_WORD_CLASS_BODY = r"\p{L}\p{N}_"


def java_pattern(pattern: str) -> str:
    """Rewrite a Python-style regular expression for Java's engine.

    ``\\w`` becomes Unicode-aware as in Python, and a final ``$`` becomes ``\\z``
    so that a trailing newline does not match, as it would with ``$``.
    """
    out: list[str] = []
    in_class = False
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            if nxt == "w":
                out.append(_WORD_CLASS_BODY if in_class else f"[{_WORD_CLASS_BODY}]")
            else:
                out.append(ch + nxt)
            i += 2
            continue
        if ch == "[" and not in_class:
            in_class = True
        elif ch == "]" and in_class:
            in_class = False
        out.append(ch)
        i += 1
    text = "".join(out)
    if text.endswith("$") and not text.endswith("\\$"):
        text = text[:-1] + r"\z"
    return text


def range_code(x: Column, *, gt=None, ge=None, lt=None, le=None, is_float: bool = False) -> Column:
    """First failing bound among gt, ge, lt, le. NaN fails every bound."""
    nan = F.isnan(x) if is_float else F.lit(False)
    chain = None
    for code, bound, passes in (
        ("gt", gt, lambda b: x > F.lit(b)),
        ("ge", ge, lambda b: x >= F.lit(b)),
        ("lt", lt, lambda b: x < F.lit(b)),
        ("le", le, lambda b: x <= F.lit(b)),
    ):
        if bound is None:
            continue
        cond = x.isNotNull() & (nan | ~passes(bound))
        chain = F.when(cond, F.lit(code)) if chain is None else chain.when(cond, F.lit(code))
    return chain if chain is not None else F.lit(None).cast("string")


def length_code(n: Column, *, min_length=None, max_length=None) -> Column:
    """min_length / max_length on a precomputed length (characters or items)."""
    chain = None
    if min_length is not None:
        chain = F.when(n < F.lit(min_length), F.lit("min_length"))
    if max_length is not None:
        cond = n > F.lit(max_length)
        chain = F.when(cond, F.lit("max_length")) if chain is None else chain.when(cond, F.lit("max_length"))
    return chain if chain is not None else F.lit(None).cast("string")


def matches(x: Column, pattern: str) -> Column:
    """Whole-value regular-expression match with Python semantics for ``\\w`` and ``$``."""
    return x.rlike(java_pattern(pattern))


def email_ok(x: Column) -> Column:
    return (F.char_length(x) <= F.lit(EMAIL_MAX_LENGTH)) & x.rlike(EMAIL_PATTERN)


def email_normalise(x: Column) -> Column:
    """Lower-case everything after the first ``@``; the local part is kept."""
    local = F.substring_index(x, "@", 1)
    domain = F.substring(x, F.char_length(local) + 2, 1 << 30)
    return F.concat(local, F.lit("@"), F.lower(domain))


def url_ok(x: Column) -> Column:
    return x.rlike(URL_PATTERN)


def url_normalise(x: Column) -> Column:
    """Lower-case scheme and host; an empty path becomes ``/``."""
    scheme = F.lower(F.regexp_extract(x, URL_PATTERN, 1))
    host = F.lower(F.regexp_extract(x, URL_PATTERN, 2))
    port = F.regexp_extract(x, URL_PATTERN, 4)
    rest = F.regexp_extract(x, URL_PATTERN, 5)
    return F.concat(scheme, F.lit("://"), host, port, F.when(rest == "", F.lit("/")).otherwise(rest))


def decimal_parts(text: Column) -> list[Column]:
    """Whole digits, fraction digits and exponent of a number's text, such as ``-12.50`` or ``1e3``; empty if it has none."""
    return [F.regexp_extract(text, r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$", i) for i in (1, 2, 3)]


def decimal_code(whole: Column, fraction: Column, exponent: Column, precision: int, scale: int) -> Column:
    """decimal_digits / decimal_places for a number's materialised :func:`decimal_parts`, without rounding.

    Leading zeros and trailing zeros of the fraction never count. Too many digits in
    all is checked first, then too many decimals, then too many integer digits.
    """
    power = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int")).cast("long")
    digits = F.concat(whole, fraction)
    upto = F.rtrim(digits, F.lit("0"))
    # The number is its digits, without zeros at either end, times ten to the power of ``shift``.
    shift = power - F.length(fraction) + F.length(digits) - F.length(upto)
    count = F.length(F.ltrim(upto, F.lit("0")))
    before, after = F.greatest(F.lit(0), count + shift), F.greatest(F.lit(0), -shift)
    return (
        F.when(whole.isNull() | (count == 0), F.lit(None))
        .when(power.isNull() | (before + after > F.lit(precision)), F.lit("decimal_digits"))
        .when(after > F.lit(scale), F.lit("decimal_places"))
        .when(before > F.lit(precision - scale), F.lit("decimal_digits"))
    )


def title_letter_runs(x: Column) -> Column:
    """Upper-case the first letter of every run of Unicode letters, lower-case the rest.

    Characters that are not letters are kept, so ``o'neil mc-donald`` becomes
    ``O'Neil Mc-Donald``.
    """
    tokens = F.regexp_extract_all(x, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        tokens,
        lambda t: F.when(
            t.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))),
        ).otherwise(t),
    )
    return F.when(x.isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def contains_space(x: Column) -> Column:
    """True when the text holds an ASCII space anywhere."""
    return F.instr(x, " ") > 0

