"""Text and identifier helpers, all built from JVM-side Spark functions."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rtrim_spaces(c: Column | str) -> Column:
    """Remove trailing space characters only; other white space and case stay."""
    return F.rtrim(_c(c))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty after removing spaces (anonymous user ids)."""
    return F.trim(_c(c)) == F.lit("")


def non_blank(c: Column | str) -> Column:
    return ~is_blank(c)


# A decimal integer with optional sign, surrounded by optional spaces.
_INT_PATTERN = r"^ *[+-]?[0-9]+ *$"


def user_id_int(c: Column | str) -> Column:
    """A user id read as a decimal integer; NULL for blank or non-integer text.

    ``'0123'`` and ``'123'`` give the same user. Used by reports, where an
    unreadable id simply does not count as a user.
    """
    c = _c(c)
    return F.when(c.rlike(_INT_PATTERN), F.trim(c).try_cast("int"))


def strict_user_id_int(c: Column | str, what: str) -> Column:
    """A user id read as a decimal integer, failing the job on text that is not one.

    Blank ids give NULL; the caller filters them where its definition says so.
    The failure is raised explicitly so it also holds with ANSI mode off.
    """
    c = _c(c)
    parsed = user_id_int(c)
    message = F.concat(F.lit(f"{what}: userId is not an integer: '"), c, F.lit("'"))
    return (
        F.when(is_blank(c), F.lit(None).cast("int"))
        .when(parsed.isNull(), F.raise_error(message).cast("int"))
        .otherwise(parsed)
    )


def unquote(c: Column | str) -> Column:
    """Remove one pair of enclosing double quotes when the text starts and ends with one."""
    c = _c(c)
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def region_code(location: Column | str) -> Column:
    """Text after the last ``', '`` of a ``'Town, XX'`` location; NULL when absent."""
    loc = _c(location)
    return F.when(loc.contains(", "), F.substring_index(loc, ", ", -1))


# Ship this module's Python helpers to the workers by value, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    # Spark has no Unicode normalizer; this Arrow-batched helper does only that step.
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: Column | str) -> Column:
    """Unicode NFC form, so composed and decomposed accents compare equal."""
    return _nfc(_c(c))


def normal_form(c: Column | str) -> Column:
    """Tolerant comparison form: NFC, lower case, white space runs made one space and trimmed."""
    lowered = F.lower(nfc(c))
    return F.regexp_replace(F.regexp_replace(lowered, r"\s+", " "), r"^ | $", "")
