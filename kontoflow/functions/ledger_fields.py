"""Column expressions for the fields of bank statement exports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM. Regular expressions end in ``\\z``
rather than ``$``: in Java ``$`` also matches before a final line break, which
would let ``'12,34\\n'`` pass as an amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A booking line is split at every ';' with no quoting.
FIELD_SEPARATOR = ";"

_DDMMYYYY = r"(?:0[1-9]|[12][0-9]|3[01])\.(?:0[1-9]|1[0-2])\.[0-9]{4}"
# An optional sign and digits, with commas anywhere among them.
_COMMA_AMOUNT = r"^,*+(?:[+-],*+)?[0-9][0-9,]*+\z"
# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"


def split_fields(line: Column) -> Column:
    """All ';'-separated fields of a line, trailing empty fields kept."""
    return F.split(line, FIELD_SEPARATOR, -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, NULL when the line is shorter."""
    return F.get(fields, index)


def is_ddmmyyyy(s: Column) -> Column:
    """True when ``s`` is dd.MM.yyyy with day 01-31 and month 01-12, nothing else."""
    return F.coalesce(s.rlike(rf"^{_DDMMYYYY}\z"), F.lit(False))


def dated_amount(line: Column) -> Column:
    """Field 3 of a line that has one and starts with a dd.MM.yyyy date, else ''.

    One match on the line itself, so a filter on bookings can run before the
    line is split.
    """
    return F.regexp_extract(line, rf"^{_DDMMYYYY};[^;]*+;[^;]*+;([^;]*+)", 1)


def parse_ddmmyyyy(s: Column) -> Column:
    """Date of a dd.MM.yyyy string; a day past the month's end gives its last day.

    '31.02.2016' is 2016-02-29 and '31.04.2016' is 2016-04-30, as a lenient
    calendar resolver reads them. Anything else that is not dd.MM.yyyy with a
    day 01-31 and month 01-12 gives NULL.
    """
    first = F.make_date(F.substring(s, 7, 4).cast("int"), F.substring(s, 4, 2).cast("int"), F.lit(1))
    day = F.substring(s, 1, 2).cast("int")
    clamped = F.least(F.date_add(first, day - 1), F.last_day(first))
    return F.when(is_ddmmyyyy(s), clamped)


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def comma_cents(amount: Column) -> Column:
    """Integer cents of a decimal-comma amount read by deleting every comma.

    What remains must be an optional sign and ASCII digits: '-12,34' is -1234,
    '12,3' is 123, '12' is 12, '+5,00' is 500. Anything else ('1.234,56',
    '12,50 EUR', ' 5,00', '') gives NULL. Values are 64-bit, never wrapped.
    """
    readable = F.regexp_extract(amount, _COMMA_AMOUNT, 0)  # '' when it is not
    return F.replace(readable, F.lit(","), F.lit("")).try_cast("long")


def first_word(text: Column) -> Column:
    """Text up to its first U+0020 space; case, tabs and no-break spaces kept."""
    return F.substring_index(text, " ", 1)


# Up to the first Unicode white space (no-break space included) after any leading one.
_FIRST_WORD = r"^\p{IsWhite_Space}*(\P{IsWhite_Space}*)"


def normalized_word(text: Column) -> Column:
    """First word of a text with surrounding white space removed, upper-cased.

    Leading and trailing Unicode white space (no-break space included) is
    stripped, the rest is cut before its first white-space character and
    upper-cased by Unicode rules; '' when nothing is left.
    """
    return F.upper(F.regexp_extract(text, _FIRST_WORD, 1))


def merchant_word(text: Column) -> Column:
    """First word of a text, lower-cased, with umlauts and sharp s written out.

    'MÖBELHOF', ' möbelhof' and 'Moebelhof' are all 'moebelhof'; an umlaut may
    also be its vowel followed by a combining diaeresis.
    """
    word = F.lower(F.regexp_extract(text, _FIRST_WORD, 1))
    for letter, combined in (("a", "ä"), ("o", "ö"), ("u", "ü")):
        word = F.regexp_replace(word, f"{combined}|{letter}\u0308", f"{letter}e")
    return F.replace(word, F.lit("ß"), F.lit("ss"))


_GERMAN_PREFIX = r"^-?[0-9.]*(,[0-9]*)?"


def german_amount(amount: Column) -> Column:
    """Value of a German-format amount as a lenient locale parser reads it.

    The longest prefix of an optional '-', digits and dots, then optionally a
    comma and digits is read; dots are grouping (sizes unchecked), the comma is
    the decimal point and the rest of the string is ignored. So '-1.234,56' is
    -1234.56, '1.5' is 15, '12,50 EUR' and '12,50-' are 12.5. NULL when the
    prefix holds no digit, when the amount is NULL, '', starts with '+' or
    white space, or the prefix is followed by an exponent ('12E2').
    """
    prefix = F.regexp_extract(amount, _GERMAN_PREFIX, 0)
    rest = F.substring(amount, F.length(prefix) + 1, 1 << 30)
    has_digit = prefix.rlike("[0-9]")
    exponent = rest.rlike(r"^[eE][0-9]")
    number = F.replace(F.replace(prefix, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    value = number.try_cast("double")
    return F.when(has_digit & ~exponent, value)
