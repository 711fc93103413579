"""Importing numeric files against plain Python, with files read in one or many parts."""

import math
import os
import re

import pytest

from sparkfit.sources.csv_folder import import_folder

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)

FILES = {
    "plain.csv": "1,2\n3,4\n",
    "no end.csv": "1,2\r\n3,4\r\n5,6e-1",
    "old ends.csv": "1,2\r3,4\r",
    "deep/er/long.csv": "".join(f" {i} ,\t{i * 0.5},,\n" for i in range(3000)),
    "deep/late width.csv": "".join(f"{i},1\n" for i in range(2000)) + "7\n" + "x\n" * 5,
    "late word.csv": "1\n2\n3\nn/a\n5,6\n",
    "blank.csv": "1,2\n\n3,4\n",
    "header.csv": "x,y\n1,2\n",
    "blank end.csv": "1,2\n \n",
    "infinite.csv": "1,1e999\n",
    "not a number.csv": "1,NaN\n",
    "commas.csv": "1,,2\n",
    "empty.csv": "",
    "one byte.csv": "5",
}


def by_hand(text):
    lines = re.split("\r\n|\r|\n", text)
    lines = lines[:-1] if lines[-1] == "" else lines
    rows = []
    for number, line in enumerate(lines, 1):
        fields = [f.strip("".join(map(chr, range(33)))) for f in line.rstrip(",").split(",")]
        values = [float(f) if NUMBER.fullmatch(f) else math.inf for f in fields]
        if not all(map(math.isfinite, values)) or (rows and len(values) != len(rows[0][1])):
            return [(number, None)]
        rows.append((number, values))
    return rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("numbers")
    for name, text in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return root


@pytest.mark.parametrize("part_bytes", ["128m", "1000", "7"])
def test_files_are_imported_whole_or_refused(spark, folder, part_bytes):
    files = ["one byte.csv", "no end.csv", "old ends.csv", "blank.csv", "late word.csv"] if part_bytes == "7" else list(FILES)
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        path = str(folder) if len(files) == len(FILES) else f"{folder}/{{{','.join(files)}}}"
        found = import_folder(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_name = {name: [] for name in files}
    for row in found:
        name = next(n for n in files if os.fspath(row.file_name).replace("%20", " ").endswith("/" + n))
        by_name[name].append((row.line_no, row.features))
    assert {n: sorted(rows) for n, rows in by_name.items()} == {n: by_hand(FILES[n]) for n in files}
