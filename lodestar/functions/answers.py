"""Validation of typed questionnaire answers."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, as two aligned strings."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


DIGITS_ANY_SCRIPT, DIGITS_ASCII = _decimal_digit_map()

REASON_MISSING = "missing"
REASON_NOT_INTEGER = "not_integer"
REASON_OUT_OF_RANGE = "out_of_range"


def ascii_digits(col: Column) -> Column:
    """Replace decimal digits of any script with ASCII digits."""
    return F.translate(col, DIGITS_ANY_SCRIPT, DIGITS_ASCII)


# Integers (after digit normalisation): an optional sign and ASCII digits, nothing else.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# The integers 0 to 5 written textually: leading zeros and a '+' allowed, '-0' is zero.
ZERO_TO_FIVE_PATTERN = r"\A(?:\+?0*[0-5]|-0+)\z"


def judge_normalised(raw: Column, norm: Column) -> Column:
    """``struct(value, reason)`` from the raw answer and its digit-normalised text.

    The 0..5 range is checked on the text itself, so arbitrarily long digit strings
    never overflow a cast; only in-range answers (at most a few characters after
    leading zeros) are converted to a number.
    """
    in_range = norm.rlike(ZERO_TO_FIVE_PATTERN)
    reason = (
        F.when(raw.isNull(), F.lit(REASON_MISSING))
        .when(~norm.rlike(INTEGER_PATTERN), F.lit(REASON_NOT_INTEGER))
        .when(~in_range, F.lit(REASON_OUT_OF_RANGE))
    )
    value = F.when(in_range, norm.try_cast("int"))
    return F.struct(value.alias("value"), reason.alias("reason"))


def validate_answer(col: Column) -> Column:
    """Judge a typed answer; returns ``struct(value INT, reason STRING)``.

    An answer is an integer when it is an optional ``+`` or ``-`` followed by one or
    more decimal digits of any script and nothing else. ``reason`` is ``missing`` for
    NULL, ``not_integer`` for other text (including empty), ``out_of_range`` for
    integers outside 0..5 and NULL when accepted; ``value`` is set only for accepted
    answers.
    """
    return judge_normalised(col, ascii_digits(col))
