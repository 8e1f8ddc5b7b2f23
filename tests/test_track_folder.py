"""Taking in a folder of track files; the files are made up for the tests."""

from __future__ import annotations

import os

from tests.test_ingest_lines import GOOD, LINES
from trackscope.plans import ingest

HEADER = LINES[0][2]


def test_every_file_is_reported_and_bad_lines_are_set_aside(spark, scratch_dir):
    later = GOOD.replace("02:07:01", "02:08:01")
    files = {
        "tracks/7/a.csv": f"﻿{HEADER}\r\n{later}\r\n{GOOD}\r\n",
        "tracks/7/b 100%+é.csv": f"{GOOD}\n{GOOD}\n7,8\n{GOOD.replace('2010', '2010-')}\n{GOOD.replace('39.', '99.')}\n,{GOOD[2:]}",
        "empty.csv": "", "only header.csv": HEADER, "big.csv": f"{GOOD}\n" * 3000,
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/in/{name}"), exist_ok=True)
        with open(f"{scratch_dir}/in/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)  # splits the big file
    try:
        found = ingest.ingest_track_folder(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
        rows = {r.file_name: tuple(r)[1:6] + tuple(str(t) for t in r[6:]) for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first, last = "2010-09-18 02:07:01", "2010-09-18 02:08:01"
    assert rows == {
        "tracks/7/a.csv": (2, 0, 0, 0, 0, first, last),
        "tracks/7/b 100%+é.csv": (2, 1, 1, 1, 1, first, first),
        "empty.csv": (0, 0, 0, 0, 0, "None", "None"), "only header.csv": (0, 0, 0, 0, 0, "None", "None"),
        "big.csv": (3000, 0, 0, 0, 0, first, first),
    }
    written = ingest.IngestedLines(f"{scratch_dir}/out")
    assert written.fixes(spark).count() == 3004
    assert {(r.line[:4], r.reason) for r in written.quarantine(spark).collect()} == {
        ("7,8", "field_count"), ("7,39", "bad_time"), ("7,99", "out_of_range"), (",39.", "bad_number")}
