"""``KEY=VALUE`` settings files as a table of pairs.

Files arrive as binary content with a declared encoding. Each is decoded,
split into numbered lines and matched against the key/value pattern, with built-in
functions except for rare character sets, so many files are parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordguard.sources.character_sets import readable

# One settings line: optional 'export', a key, '=', the value (outer white space trimmed).
KV_PATTERN = r"(?s)^\s*(?:export\s+)?([A-Za-z_][A-Za-z0-9_]*)\s*=\s*(.*?)\s*\z"


def decode(content: Column, encoding: Column) -> Column:
    """Text of a file's bytes in its encoding; UTF-8 when the encoding is null.

    Bytes that are not valid become U+FFFD, so that a damaged file can't end the job. A
    file whose character set is unknown has no text. UTF-8 and Latin-1 are decoded by
    built-in functions; only other files go through Python.
    """
    name = F.regexp_replace(F.lower(encoding), "[-_]", "")
    latin, utf8 = name.isin("latin1", "iso88591"), encoding.isNull() | (name == "utf8")
    return (
        F.when(latin, F.decode(content, "ISO-8859-1"))
        .when(utf8, F.regexp_replace(F.make_valid_utf8(content.cast("string")), "^\ufeff", ""))
        .otherwise(readable(F.when(~latin & ~utf8, content), encoding))
    )


def strip_quotes(v: Column) -> Column:
    """Remove one pair of matching surrounding quotes, single or double."""
    quoted = (F.char_length(v) >= 2) & (
        (v.startswith('"') & v.endswith('"')) | (v.startswith("'") & v.endswith("'"))
    )
    return F.when(quoted, F.substr(v, F.lit(2), F.char_length(v) - 2)).otherwise(v)


def lines(files: DataFrame, keep: list[str], content: str = "content", encoding: str = "encoding") -> DataFrame:
    """One row per line: ``keep`` columns, ``line`` (from 1) and ``text``.

    Lines are split at ``\\n``; one ``\\r`` before it is dropped; the empty
    piece after a closing newline is not a line.
    """
    text = decode(F.col(content), F.col(encoding))
    staged = files.select(*keep, F.split(text, "\n", -1).alias("_pieces"))
    exploded = staged.select(*keep, F.size("_pieces").alias("_n"), F.posexplode("_pieces").alias("_pos", "_piece"))
    exploded = exploded.where(~((F.col("_pos") == F.col("_n") - 1) & (F.col("_piece") == "")))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("line"),
        F.regexp_replace("_piece", "\r$", "").alias("text"),
    )


def is_blank(text: Column) -> Column:
    return text.rlike(r"^\s*$")


def is_comment(text: Column) -> Column:
    return text.rlike(r"^\s*#")


def parse_pairs(numbered: DataFrame, keep: list[str]) -> DataFrame:
    """Lines matching the pattern as ``key`` and ``value`` (quotes stripped)."""
    t = F.col("text")
    pairs = numbered.where(t.rlike(KV_PATTERN))
    raw_value = F.regexp_extract(t, KV_PATTERN, 2)
    return pairs.select(
        *keep, "line", F.regexp_extract(t, KV_PATTERN, 1).alias("key"), raw_value.alias("_v")
    ).select(*keep, "line", "key", strip_quotes(F.col("_v")).alias("value"))


def bad_lines(numbered: DataFrame, keep: list[str]) -> DataFrame:
    """Lines that are neither pairs, comments nor blank."""
    t = F.col("text")
    return numbered.where(~is_blank(t) & ~is_comment(t) & ~t.rlike(KV_PATTERN)).select(*keep, "line", "text")
