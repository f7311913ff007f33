"""Column expressions shared by the operators. All are built-in Spark functions,
so they run inside whole-stage code generation with no Python per row."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a phone loses before deduplication; search keeps the '+'.
PHONE_DEDUP_DROP = "+-() "
PHONE_SEARCH_DROP = "-() "

# Website prefixes and separators removed, in this order, before a website search.
WEBSITE_DROP = ("https://", "http://", "www.", "/")

# Used when a campaign names no keywords.
DEFAULT_KEYWORDS = ("fleet washing", "truck wash")
# Owners used when a campaign names no agents.
DEFAULT_AGENTS = ("944", "968")

DEFAULT_MILES = 40
MILES_PER_METRE = 0.00062137

TRAINING_BRANCH = 83
TRAINING_ALIAS_BRANCH = 14
TRAINING_CITY = "Training"
TRAINING_ALIAS_CITY = "Melbourne"

# Tags and fixed values of a lead created from a place search.
LEAD_TAGS = "{state:lead}|{state:lead(unqualified)}"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Case- and trailing-space-insensitive form used for text equality."""
    return F.lower(F.rtrim(col(c)))


def icontains(hay: str | Column, needle: str | Column) -> Column:
    """Literal, case-insensitive substring test; NULL on either side is not a match."""
    needle_c = F.lit(needle.lower()) if isinstance(needle, str) else F.lower(needle)
    return F.coalesce(F.lower(col(hay)).contains(needle_c), F.lit(False))


def iequals(a: str | Column, b: str | Column) -> Column:
    """Equality ignoring case and trailing spaces; NULL is never equal."""
    b_c = F.lit(b.rstrip(" ").lower()) if isinstance(b, str) else fold(b)
    return F.coalesce(fold(a) == b_c, F.lit(False))


def dedup_phone(c: str | Column) -> Column:
    return F.translate(col(c), PHONE_DEDUP_DROP, "")


def search_phone(c: str | Column) -> Column:
    return F.translate(col(c), PHONE_SEARCH_DROP, "")


def website_key(c: str | Column) -> Column:
    """Website with scheme, ``www.`` and slashes removed anywhere (case-sensitively)."""
    out = col(c)
    for token in WEBSITE_DROP:
        out = F.replace(out, F.lit(token), F.lit(""))
    return out


def keyword_phone_form(keyword: str) -> str:
    """Phone form of a search keyword: digits only when it has '(', ')' or '-',
    otherwise the keyword without spaces."""
    if any(ch in keyword for ch in "()-"):
        return "".join(ch for ch in keyword if ch.isdigit())
    return keyword.replace(" ", "")


_NUMERIC = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*")


def is_numeric_keyword(keyword: str) -> bool:
    """Whether keyword search mode 0 treats the keyword as a number: the
    keyword or its phone form is a decimal numeric string."""
    return any(_NUMERIC.fullmatch(form) for form in (keyword, keyword_phone_form(keyword)))


def split_list(c: str | Column) -> Column:
    """A comma list as an array of trimmed, non-empty items, in order."""
    return F.filter(F.transform(F.split(col(c), ","), lambda x: F.trim(x)), lambda x: x != "")


def list_with_pos(c: str | Column, decode: bool = False) -> Column:
    """A comma list as an ordered array of ``struct(pos, item)``.

    ``pos`` is the 1-based position in the raw list; items are trimmed (after
    URL-decoding when asked, an invalid escape keeping the item) and empty
    items are dropped.
    """
    def clean(x: Column) -> Column:
        if decode:
            x = F.coalesce(F.try_url_decode(x), x)
        return F.trim(x)

    raw = F.split(col(c), ",")
    items = F.transform(raw, lambda x, i: F.struct((i + 1).alias("pos"), clean(x).alias("item")))
    return F.filter(items, lambda s: s["item"] != "")


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def metres(miles: Column) -> Column:
    return F.round(miles / F.lit(MILES_PER_METRE)).cast("bigint")


def lead_branch(location_id: str | Column) -> Column:
    """Leads found for the training branch are filed under its alias branch."""
    loc = col(location_id)
    return F.when(loc == TRAINING_BRANCH, F.lit(TRAINING_ALIAS_BRANCH).cast("bigint")).otherwise(loc)


def blank_to(c: str | Column, value: str = "") -> Column:
    """``value`` when the text is NULL, '' or '0' (values a lead form treats as empty), else the text."""
    x = col(c)
    return F.when(x.isNull() | (x == "") | (x == "0"), F.lit(value)).otherwise(x)


def wall_time(moment: dt.datetime) -> Column:
    """A timestamp without zone. Written as text, so that it doesn't shift with the time zone of the machine that plans the job."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
