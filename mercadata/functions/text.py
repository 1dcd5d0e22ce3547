"""Text cleaning: postal prefixes, city and category names, review comments.

Everything here is a native Spark expression. Unicode compatibility decomposition (NFKD) comes
from the ICU library that ships with Spark, called only on values that hold non-ASCII characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZIP_WIDTH = 5
DEFAULT_CATEGORY = "outros"
COUNTRY = "Brazil"

# The whitespace characters of Python's ``str`` regular expressions within ASCII: tab, line feed,
# vertical tab, form feed, carriage return, the four separators 0x1C-0x1F, and space.
_WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F ]"
# A trailing run of one or more (whitespace, two lower-case letters) groups, such as " sp" or
# " rj sp": a state or country code left at the end of a name.
TRAILING_CODES = f"({_WS}+[a-z]{{2}})+\\z"
NON_ASCII = "[^\\x00-\\x7F]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_zip(c: Column | str, width: int = ZIP_WIDTH) -> Column:
    """Left-pad a postal prefix with zeros to ``width``; longer values and NULL stay as they are."""
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def nfkd(c: Column | str) -> Column:
    """Unicode NFKD of a string; values that are pure ASCII skip the decomposition."""
    c = _col(c)
    decomposed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"),
                                 F.lit("decompose"), c, F.lit(True))
    return F.when(c.rlike(NON_ASCII), decomposed).otherwise(c)


def ascii_fold(c: Column | str) -> Column:
    """Lower-case, decompose (NFKD) and drop every character outside ASCII."""
    return F.regexp_replace(nfkd(F.lower(_col(c))), NON_ASCII, "")


def normalize_text(c: Column | str, strip_codes: bool = True) -> Column:
    """Normalise a name for matching and display.

    In order: lower-case; NFKD; drop non-ASCII; '/', ',' and '-' become spaces; remove a trailing
    run of two-letter codes (``strip_codes``); collapse whitespace runs to one space; trim. NULL
    stays NULL. So 'São Paulo - SP' gives 'sao paulo' and 'Santa Fé' gives 'santa' (the strip
    cannot tell a code from a short word); a trailing space blocks the strip.
    """
    out = F.translate(ascii_fold(c), "/,-", "   ")
    if strip_codes:
        out = F.regexp_replace(out, TRAILING_CODES, "")
    out = F.regexp_replace(out, f"{_WS}+", " ")
    return F.trim(out)


def default_category(c: Column | str, default: str = DEFAULT_CATEGORY) -> Column:
    """A NULL category becomes ``default``, then the name is normalised; '' stays ''."""
    return normalize_text(F.coalesce(_col(c), F.lit(default)))


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter; lower-case the rest.

    'santa barbara d'oeste' gives 'Santa Barbara D'Oeste' and '4o distrito' gives '4O Distrito'.
    The text is cut after each non-letter, and each piece gets an upper-case first character.
    """
    pieces = F.split(_col(c), "(?<=[^A-Za-z])")
    titled = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.array_join(titled, "")


def location_label(city: Column | str, state: Column | str, country: str = COUNTRY) -> Column:
    """'Title City, STATE, Country'; NULL when the city or the state is NULL."""
    return F.concat(title_case(city), F.lit(", "), F.upper(_col(state)), F.lit(f", {country}"))


# Comment texts that are placeholders for a missing value, not real comments.
PLACEHOLDER_COMMENTS = ["None", "nan"]


def clean_comment(c: Column | str) -> Column:
    """Each CR and LF becomes one space; the exact texts 'None' and 'nan' become NULL."""
    flat = F.translate(_col(c), "\r\n", "  ")
    return F.when(~flat.isin(*PLACEHOLDER_COMMENTS), flat)


def has_comment(cleaned: Column | str) -> Column:
    """1 when the cleaned comment is not NULL, even if it is empty; else 0."""
    return _col(cleaned).isNotNull().cast("int")
