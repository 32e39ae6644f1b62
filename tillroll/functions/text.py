"""Text rules for the free-text columns.

Spark's ``trim`` removes only the space character U+0020, which is exactly the
rule for delivered text: tabs, no-break spaces and inner spaces are data.
Upper-casing uses Spark's ``upper``, which follows Unicode case mapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove U+0020 from both ends; null stays null."""
    return F.trim(_col(c))


def capitalize_first(c: Column | str) -> Column:
    """Upper-case the first character and keep the rest as written.

    Unlike ``initcap`` this leaves every other character alone, so
    ``'hi-Fi'`` becomes ``'Hi-Fi'``; an empty string stays empty.
    """
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substr(c, F.lit(2)))


def legacy_label(c: Column | str) -> Column:
    """The label an earlier release wrote: the whole value upper-cased,
    followed by the value without its first character
    (``'Furniture'`` -> ``'FURNITUREurniture'``)."""
    c = _col(c)
    return F.concat(F.upper(c), F.substr(c, F.lit(2)))


def repair_legacy_label(c: Column | str) -> Column:
    """Undo :func:`legacy_label` where a value has its shape, else keep it.

    A label of odd length ``2n - 1`` (``n >= 2``) is a legacy label when its
    first ``n`` characters equal the upper-cased form of its first character
    followed by its last ``n - 1`` characters; the repair keeps exactly those
    two parts.  A repaired label no longer has that shape, so the repair is
    idempotent on real labels.
    """
    c = _col(c)
    length = F.char_length(c)
    half = ((length + 1) / 2).cast("int")
    repaired = F.concat(F.substring(c, 1, 1), F.substr(c, half + 1))
    is_legacy = (
        (length >= 3)
        & (length % 2 == 1)
        & (F.substr(c, F.lit(1), half) == F.upper(repaired))
    )
    return F.when(is_legacy, repaired).otherwise(c)
