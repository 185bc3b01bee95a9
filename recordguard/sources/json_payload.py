"""Strict parsing of JSON text that must hold exactly one object.

Spark's ``try_parse_json`` already rejects malformed text and repeated keys,
but stops reading after the first complete value, so ``{"a":1} junk`` would
pass. Wrapping the text as ``[<text>,"<end marker>"]`` closes that gap in the
same single parse: any text after the object either breaks the array syntax
or shifts the marker out of the second slot. The marker is drawn anew in each
process, so no input can contain it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

END_MARKER = uuid.uuid4().hex


def wrap_and_parse(text: Column) -> Column:
    """Variant of ``[<text>,"<end marker>"]``; null when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"' + END_MARKER + '"]')))


def object_of(wrapped: Column, text_is_object: Column) -> Column:
    """The object from a :func:`wrap_and_parse` result; null unless exactly one object was sent.

    Pass a materialised column for ``wrapped``: it is read three times.
    """
    closed = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_MARKER)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(closed & text_is_object, F.try_variant_get(wrapped, "$[0]", "variant"))


def starts_object(text: Column) -> Column:
    return text.rlike(r"^[ \t\r\n]*\{")
