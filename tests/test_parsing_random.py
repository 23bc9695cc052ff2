"""Randomised cross-checks of the JVM expressions against plain-Python statements of the same rules."""

import datetime as dt
import random
import re

from tablewright.functions.masking import mask_keep_last, mask_value
from tablewright.functions.timestamps import event_time

_RULE = re.compile(r"\s*(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?)?\s*", re.ASCII)


def python_event_time(text):
    if text is None:
        return None
    m = _RULE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    micros = int((frac or "0").ljust(6, "0"))
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micros)
    except ValueError:
        return None


def _random_stamp(rng):
    y = rng.choice(["2025"] * 4 + ["2024", "1999", "2100", "25", "20255"])
    mo = rng.choice(["01", "02", "03", "04", "12"] * 2 + ["13", "00", "1"])
    d = rng.choice(["01", "15", "28"] * 3 + ["29", "30", "31", "32", "1"])
    text = f"{y}-{mo}-{d}"
    if rng.random() < 0.7:
        sep = rng.choice([" ", "T", "t", "  ", "_"])
        hh = rng.choice(["00", "09", "23"] * 2 + ["24", "7"])
        mm = rng.choice(["00", "59"] * 2 + ["60"])
        ss = rng.choice(["00", "59"] * 2 + ["60", "5"])
        text += f"{sep}{hh}:{mm}:{ss}"
        if rng.random() < 0.5:
            text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 8)))
    pad = rng.choice(["", " ", "  ", "\t", "\n"])
    text = rng.choice([text, pad + text, text + pad, pad + text + pad])
    return rng.choice([text] * 8 + ["", "n/a", None, "01/02/2025", text[:-1]])


def test_event_time_matches_python_rule(spark):
    rng = random.Random(20250101)
    stamps = [_random_stamp(rng) for _ in range(4000)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", event_time("s").alias("t")).collect()}
    mismatches = [(s, got[i], python_event_time(s)) for i, s in enumerate(stamps) if got[i] != python_event_time(s)]
    assert not mismatches, mismatches[:5]
    assert sum(v is not None for v in got.values()) > 300  # the sample holds many valid stamps too


def test_masking_matches_python_on_random_text(spark):
    rng = random.Random(7)
    alphabet = "0123456789 -abcXYZ éß東🙂"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 24))) for _ in range(2000)] + [None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.m for r in df.select("i", mask_keep_last("v").alias("m")).collect()}
    assert all(got[i] == (None if v is None else mask_value(v)) for i, v in enumerate(values))
