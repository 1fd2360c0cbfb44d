"""Splitting and decoding of delimited, URL-encoded text columns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_keep_inner(col: Column, sep: str) -> Column:
    """Split on the literal ``sep`` and drop trailing empty pieces.

    Leading and inner empty pieces are kept: ``'a,,b,'`` -> ``['a', '', 'b']``,
    ``',a'`` -> ``['', 'a']``; text made only of separators gives ``[]`` and
    empty text gives ``['']``. NULL stays NULL. ``col`` is referenced twice, so an
    expensive input (such as a decoder) is evaluated at most twice per row.
    """
    pattern = re.escape(sep)
    return F.when(col.rlike(f"\\A(?:{pattern})+\\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(col, f"(?:{pattern})+\\z", ""), pattern, -1)
    )


def has_bad_escape(col: Column) -> Column:
    """True when the text holds a ``%`` not followed by two hex digits."""
    return col.rlike("%(?![0-9A-Fa-f]{2})")


def form_decode(col: Column, strict: bool = False) -> Column:
    """Decode URL form text: ``+`` is a space and ``%XX`` bytes are read as UTF-8.

    An invalid or incomplete escape gives NULL, or fails the job when ``strict``.
    """
    if strict:
        return F.when(
            has_bad_escape(col), F.raise_error(F.concat(F.lit("invalid URL escape in: "), col))
        ).otherwise(F.url_decode(col))
    return F.when(has_bad_escape(col), F.lit(None).cast("string")).otherwise(F.try_url_decode(col))


def decode_tags(col: Column, strict: bool = False) -> Column:
    """Tags of a URL-encoded, comma-joined tag text.

    NULL text is read as empty. Decoding happens before splitting, so an encoded
    comma (``%2C``) separates tags. The result is NULL when the text cannot be
    decoded (the job fails instead when ``strict``).
    """
    decoded = form_decode(F.coalesce(col, F.lit("")), strict)
    return split_keep_inner(decoded, ",")


def split_genres(col: Column) -> Column:
    """Genre list of a pipe-joined genre text (trailing empty pieces dropped, no trimming)."""
    return split_keep_inner(col, "|")
