"""DuckDB expressions that restate the cleaning rules, used by the reference SQL of the jobs.

DuckDB has no NFKD, so the accent fold is a replacement table derived from Python's
``unicodedata`` for the Latin, punctuation and ligature blocks, where each character maps to the
ASCII part of its decomposition.
"""

from __future__ import annotations

import unicodedata

# Unicode blocks covered by the SQL accent fold: Latin-1 Supplement and Latin Extended-A/B,
# Latin Extended Additional, General Punctuation, and the Latin ligatures.
_FOLD_BLOCKS = [(0x0080, 0x024F), (0x1E00, 0x1EFF), (0x2000, 0x206F), (0xFB00, 0xFB06)]


def _fold_table() -> tuple[str, str, list[tuple[str, str]]]:
    single_from, single_to, multi = [], [], []
    for lo, hi in _FOLD_BLOCKS:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if ch.lower() != ch and len(ch.lower()) == 1:
                continue  # folded after lower-casing as its lower-case form
            ascii_part = "".join(x for x in unicodedata.normalize("NFKD", ch) if ord(x) < 128)
            if len(ascii_part) == 1:
                single_from.append(ch)
                single_to.append(ascii_part)
            elif len(ascii_part) > 1:
                multi.append((ch, ascii_part))
    return "".join(single_from), "".join(single_to), multi


_FROM, _TO, _MULTI = _fold_table()


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def sql_ascii_fold(x: str) -> str:
    """Lower-case, fold accents and compatibility forms, drop the rest of non-ASCII."""
    out = f"lower({x})"
    for ch, rep in _MULTI:
        out = f"replace({out}, {_lit(ch)}, {_lit(rep)})"
    out = f"translate({out}, {_lit(_FROM)}, {_lit(_TO)})"
    return f"regexp_replace({out}, '[^\\x00-\\x7F]', '', 'g')"


WS = "[\\x09\\x0A\\x0B\\x0C\\x0D\\x1C-\\x1F\\x20]"


def sql_normalize(x: str) -> str:
    """The name normalisation of ``mercadata.functions.text.normalize_text``."""
    out = f"translate({sql_ascii_fold(x)}, '/,-', '   ')"
    out = f"regexp_replace({out}, '({WS}+[a-z]{{2}})+$', '', 'g')"
    out = f"regexp_replace({out}, '{WS}+', ' ', 'g')"
    return f"trim({out})"


def sql_pad_zip(x: str) -> str:
    return f"CASE WHEN length({x}) < 5 THEN lpad({x}, 5, '0') ELSE {x} END"


def sql_title(x: str) -> str:
    return (f"array_to_string(list_transform(range(1, length({x}) + 1), lambda i: CASE WHEN i = 1 "
            f"OR NOT regexp_matches(substr({x}, i - 1, 1), '[A-Za-z]') THEN upper(substr({x}, i, 1)) "
            f"ELSE lower(substr({x}, i, 1)) END), '')")


def sql_floor_days(a: str, b: str) -> str:
    return f"CAST(floor(date_diff('microsecond', {a}, {b}) / 86400000000.0) AS INTEGER)"
