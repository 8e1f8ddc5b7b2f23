"""The Spark line parser against a plain-Python statement of the same rules on fuzzed lines."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from trackscope.sources.lines import HEADER, classify_lines

INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
TIME = re.compile(r"[0-9]{2}:[0-9]{2}:[0-9]{2}")


def _tidy(field: str) -> str:
    t = field.strip(" ")
    if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
        t = t[1:-1].strip(" ")
    return t


def _int(text: str, bits: int):
    if not INTEGER.fullmatch(text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def _finite(text: str):
    if not DECIMAL.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def expected_outcome(line: str):
    """(status, parsed values) following the documented rules."""
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("\ufeff"):
        line = line[1:]
    fields = [_tidy(f) for f in line.split(",")]
    header = len(fields) == 8 and all(f.lower() == h.lower() for f, h in zip(fields, HEADER))
    if line == "" or header:
        return "skip", None
    if len(fields) != 8:
        return "field_count", None
    user, lat, lon = _int(fields[0], 64), _finite(fields[1]), _finite(fields[2])
    zero, alt, serial = _int(fields[3], 32), _finite(fields[4]), _finite(fields[5])
    if None in (user, lat, lon, zero, alt, serial):
        return "bad_number", None
    ts = None
    if DATE.fullmatch(fields[6]) and TIME.fullmatch(fields[7]):
        try:
            ts = dt.datetime.strptime(f"{fields[6]} {fields[7]}", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            ts = None
    if ts is None:
        return "bad_time", None
    if not (-90 <= lat <= 90 and -180 <= lon <= 180):
        return "out_of_range", None
    return "good", (user, lat, lon, zero, alt, serial, ts)


# Made-up field values, good and bad, for the fuzzed lines.
IDS = ["7", "+12", "-3", "007", "7.0", "", "x", "99999999999999999999", ' "42" ']
COORDS = ["39.99", "-23.5", "95.5", "-181", "180", "1e1", ".5", "1.", "NaN", "inf", "", " 40.1 ",
          '"116.3"', "1e999", "abc", "+.25"]
ZEROS = ["0", "1", "-0", "0.0", "", "3000000000"]
DATES = ["2009-07-06", "2009-02-30", "2011-13-01", "7/6/2009", " 2010-03-14", "2008-02-29",
         "", "null", "2009-7-06"]
TIMES = ["02:07:01", "24:00:01", "9:5:7", "12:61:00", "23:59:60", "23:59:59", "12:30", ""]


def _fuzz_line(rng: random.Random) -> str:
    roll = rng.random()
    if roll < 0.03:
        return rng.choice(["", "\r", ",".join(HEADER), "\ufeff" + ",".join(HEADER),
                           ", ".join(h.lower() for h in HEADER), "#ÿ-Ω~ÿ-Ω~"])
    fields = [rng.choice(IDS), rng.choice(COORDS), rng.choice(COORDS), rng.choice(ZEROS),
              rng.choice(COORDS), rng.choice(COORDS), rng.choice(DATES), rng.choice(TIMES)]
    if roll < 0.1:
        fields = fields[: rng.randint(1, 7)]
    elif roll < 0.15:
        fields.append("")
    line = ",".join(fields)
    if rng.random() < 0.1:
        line += "\r"
    return line


def test_parser_matches_stated_rules(spark):
    rng = random.Random(2024)
    lines = [_fuzz_line(rng) for _ in range(3000)]
    # Bias towards good lines so the value checks see many of them.
    lines += [",".join([rng.choice(["7", "+12"]), rng.choice(["39.99", "-23.5", ".5"]),
                        rng.choice(["116.3", "-46.6"]), "0", rng.choice(["1.5", "-777"]),
                        "40000.5", rng.choice(["2009-07-06", "2008-02-29"]),
                        rng.choice(["02:07:01", "23:59:59"])]) for _ in range(500)]
    df = spark.createDataFrame([("f.csv", i, line) for i, line in enumerate(lines)],
                               "file_name string, line_no int, line string")
    got = {r.line_no: r for r in classify_lines(df).collect()}
    statuses = set()
    for i, line in enumerate(lines):
        status, values = expected_outcome(line)
        statuses.add(status)
        row = got[i]
        assert row.status == status, (line, row.status, status)
        if values is not None:
            assert (row.user_id, row.latitude, row.longitude, row.all_zero, row.altitude,
                    row.serial_day, row.ts_utc) == values, line
    assert statuses == {"skip", "field_count", "bad_number", "bad_time", "out_of_range", "good"}
