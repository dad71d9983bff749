"""The text and value rules against plain-Python restatements, on random strings.

The strings are made up for the test: random mixes of ASCII letters, digits,
punctuation, white space (including vertical tabs and form feeds), accents,
curly quotes, CJK and emoji.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from pushlens.functions import (
    ascii_key,
    ascii_text,
    category_arena,
    has_non_ascii,
    letters_key,
    parse_whole_number,
    send_time_hms,
    tracking_arena,
    utf8_hex,
)

ALPHABET = (list("abcXYZ019 ,.|:'-+") + ["\t", "\n", "\r", "\x0b", "\x0c", "é", "’", "速", "報", "\U0001F3C8",
                                           "\U0001F525", "é"])
WS = " \t\n\r\x0b\x0c"


def _strings(n: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    out: list[str | None] = [None, "", " ", "\n"]
    for _ in range(n):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 14))))
    return out


def _ascii_text(s):
    return None if s is None else re.sub(r"[^\x00-\x7f]", "", s).strip(WS)


def _tracking_arena(s):
    if s is None or "\n" in s:
        return "na"
    parts = s.split("|")
    return parts[1] if len(parts) >= 5 else "na"


def _category_arena(s):
    if s is None or "," not in s or "\n" in s:
        return "na"
    return s.split(",", 1)[1]


def _send_time(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{1,2})", s.strip(" "))
    if not m or int(m.group(1)) > 23 or int(m.group(2)) > 59:
        return None
    return f"{int(m.group(1)):02d}:{int(m.group(2)):02d}:00"


def _whole(s):
    if s is None or not re.fullmatch(r"[ \t\n\r\x0b\x0c]*[+-]?[0-9]+[ \t\n\r\x0b\x0c]*", s):
        return None
    v = int(s.strip(WS))
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def test_text_rules_match_python(spark):
    values = _strings(400, 11)
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", ascii_text("s"), has_non_ascii("s"), ascii_key("s"), letters_key("s"), utf8_hex("s"),
                     tracking_arena("s"), category_arena("s")).collect()
    for r in rows:
        s = r[0]
        assert r[1] == _ascii_text(s), repr(s)
        assert r[2] == (s is not None and any(ord(c) > 127 for c in s)), repr(s)
        assert r[3] == (None if s is None else _ascii_text(s).lower()), repr(s)
        assert r[4] == (None if s is None else re.sub(r"[^A-Za-z]", "", s).lower()), repr(s)
        assert r[5] == (None if s is None else s.encode("utf-8").hex()), repr(s)
        assert r[6] == _tracking_arena(s), repr(s)
        assert r[7] == _category_arena(s), repr(s)


def test_time_and_number_rules_match_python(spark):
    rng = random.Random(5)
    times = [None, "", " 9:05", "9:5 ", "24:00", "23:59", "0:0", "09:05:30", "n/a", "1:60", "12:3a", "\t9:05"]
    times += [f"{rng.randint(0, 30)}:{rng.randint(0, 70)}" for _ in range(60)]
    numbers = [None, "", "12", "-3", "+7", " 30", "30 ", "1.5", "1e2", "0x1A", "NaN", "9223372036854775807",
               "9223372036854775808", "-9223372036854775808", "12 3", "\t42\n"]
    numbers += [str(rng.randint(-10 ** 6, 10 ** 6)) for _ in range(40)]
    got_t = [r[0] for r in spark.createDataFrame([(t,) for t in times], "s string")
             .select(send_time_hms("s")).collect()]
    assert got_t == [_send_time(t) for t in times]
    got_n = [r[0] for r in spark.createDataFrame([(v,) for v in numbers], "s string")
             .select(parse_whole_number(F.col("s"))).collect()]
    assert got_n == [_whole(v) for v in numbers]
