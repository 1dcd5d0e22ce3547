"""Name normalisation in Spark against a plain-Python statement of the same rules, on random text."""

import random
import re
import unicodedata

from mercadata.functions.text import normalize_text, title_case

_WS = "[\t\n\x0b\x0c\r\x1c-\x1f ]"


def python_normalize(text):
    if text is None:
        return None
    text = unicodedata.normalize("NFKD", text.lower()).encode("ascii", "ignore").decode("ascii")
    text = re.sub(r"[/,-]", " ", text)
    text = re.sub(f"({_WS}+[a-z]{{2}})+\\Z", "", text)
    return re.sub(f"{_WS}+", " ", text).strip(" ")


def python_title(text):
    out, prev_letter = [], False
    for ch in text:
        is_letter = ("a" <= ch <= "z") or ("A" <= ch <= "Z")
        out.append((ch.upper() if not prev_letter else ch.lower()) if is_letter else ch)
        prev_letter = is_letter
    return "".join(out)


def random_names(n, seed=11):
    rng = random.Random(seed)
    pieces = ["são", "paulo", " ", "  ", "-", "/", ",", "sp", "RJ", "Fé", "ﬁ", "…", "º", "ª", "Ç", "ñ", "ü", "ø",
              "😀", "\t", "d'oeste", "ⅻ", "½", "x", "4", " ", "ǅ", "İ", "ß"]
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 8))) for _ in range(n)]


def test_normalize_matches_python(spark):
    names = random_names(3000) + [None]
    df = spark.createDataFrame([(s,) for s in names], "v string")
    got = [r[0] for r in df.select(normalize_text("v")).collect()]
    assert got == [python_normalize(s) for s in names]


def test_title_case_matches_python_on_ascii(spark):
    names = [python_normalize(s) for s in random_names(1000, seed=5)]
    df = spark.createDataFrame([(s,) for s in names], "v string")
    got = [r[0] for r in df.select(title_case("v")).collect()]
    assert got == [python_title(s) for s in names]
