"""Strict parsers for dates, flags, keys and amounts in string columns.

Each parser trims surrounding spaces, accepts only ASCII, and returns null for invalid input.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three date formats are supported. Years are limited to the dimension's range, 1900 to 2099.
_YEAR_PATTERN = "(?:19|20)[0-9][0-9]"
_DATE_PATTERN = rf"\A(?:{_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9]|{_YEAR_PATTERN}[0-9]{{4}}|[0-9][0-9]?/[0-9][0-9]?/{_YEAR_PATTERN})\z"
_DAY_KEY_PATTERN = r"\A[0-9]{8}\z"
_AMOUNT_PATTERN = r"\A-?[0-9]{1,13}\.[0-9]{2}\z"
_TRUE_PATTERN = r"(?i)\A(?:1|true)\z"
_FALSE_PATTERN = r"(?i)\A(?:0|false|)\z"


def keyword(text: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def _format_iso_date(digits: Column) -> Column:
    """Reformat YYYYMMDD as YYYY-MM-DD."""
    return F.concat_ws(
        "-", *(F.substring(digits, *part) for part in ((1, 4), (5, 2), (7, 2)))
    )


def parse_date(text: Column) -> Column:
    """Parse a valid date from 1900 to 2099 in YYYY-MM-DD, YYYYMMDD or M/D/YYYY format."""
    text = F.trim(text)
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    normalized = (
        F.when(text.contains("-"), text)
        .when(
            text.contains("/"),
            F.concat_ws("-", F.substring(text, -4, 4), month_and_day),
        )
        .otherwise(_format_iso_date(text))
    )
    return F.when(text.rlike(_DATE_PATTERN), normalized.try_cast("date"))


def parse_flag(text: Column) -> Column:
    """Parse ``1`` or ``true`` as true, and ``0``, ``false``, an empty string or null as false."""
    text = F.trim(text)
    return F.when(text.isNull() | text.rlike(_FALSE_PATTERN), False).when(
        text.rlike(_TRUE_PATTERN), True
    )


def parse_day_key(text: Column) -> Column:
    """Parse exactly eight digits as an integer, without checking that they form a valid date."""
    text = F.trim(text)
    return F.when(text.rlike(_DAY_KEY_PATTERN), text.try_cast("int"))


def parse_cents(text: Column) -> Column:
    """Parse an amount such as ``-12.50``, with up to 13 integer digits, into exact cents."""
    text = F.trim(text)
    return F.when(
        text.rlike(_AMOUNT_PATTERN), F.replace(text, F.lit(".")).try_cast("bigint")
    )
