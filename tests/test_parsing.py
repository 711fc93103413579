"""Numeric line parsing under the strict, lenient and white-space rules."""

import pytest
from pyspark.sql import functions as F

from sparkfit.sources.numeric_csv import (
    LENIENT, STRICT, WHITESPACE, BadLineError, parsed, read_text_points, strict_vectors, with_file_mode_width,
)


def lines(spark, texts, file_name="f.csv"):
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")


def parse(spark, texts, rule):
    return [(r["ok"], r["values"]) for r in parsed(lines(spark, texts), rule).orderBy("line_no").collect()]


def test_six_point_file_and_edge_lines(spark):
    got = parse(spark, ["0,0", "0, 2", "2,0", "10,10", "10,12", "12,10", "1,2,", "", "1,x", " 3 ,\t4\r", "1e2,-.5"], LENIENT)
    assert got[:7] == [(True, [0.0, 0.0]), (True, [0.0, 2.0]), (True, [2.0, 0.0]), (True, [10.0, 10.0]),
                       (True, [10.0, 12.0]), (True, [12.0, 10.0]), (True, [1.0, 2.0])]
    assert got[7] == (False, None)
    assert got[8] == (False, None)
    assert got[9] == (True, [3.0, 4.0])
    assert got[10] == (True, [100.0, -0.5])


def test_non_numbers_fail(spark):
    # Made-up dirty lines of the kinds found in landed files.
    got = parse(spark, ["NaN,1", "n/a,2", "Infinity,1", "1,,2", "1e999,1", "x,y", " 1,2", "1,2,,"], LENIENT)
    assert [ok for ok, _ in got] == [False] * 8


def test_strict_rule_drops_all_trailing_commas_and_control_characters(spark):
    got = parse(spark, ["1,2,,,", "\t1 ,2\r", "1,2, "], STRICT)
    assert got[0] == (True, [1.0, 2.0])
    assert got[1] == (True, [1.0, 2.0])
    assert got[2][0] is False


def test_whitespace_rule_trims_carriage_returns(spark):
    assert parse(spark, ["1,2,\r", " 5 , 6 "], WHITESPACE) == [(True, [1.0, 2.0]), (True, [5.0, 6.0])]


def test_only_the_last_line_ending_is_dropped(spark):
    text = ["1,2\r", "1,2\r\r", "1,2,\r", "1,2\n"]
    assert [r.ok for r in parsed(lines(spark, text), LENIENT).orderBy("line_no").collect()] == [True, False, True, False]
    assert [r.ok for r in parsed(lines(spark, text), STRICT).orderBy("line_no").collect()] == [True, True, False, True]


def test_strict_scan_fails_with_first_bad_line(spark):
    ok = strict_vectors(lines(spark, ["1,2", "3,4,"]), "f.csv").orderBy("line_no").collect()
    assert [r["features"] for r in ok] == [[1.0, 2.0], [3.0, 4.0]]
    for bad, at in ((["1,2", "", "3,4"], 2), (["x,y", "1,2"], 1), (["1,2", "1,2,3"], 2), (["1,2", "1,n/a"], 2)):
        with pytest.raises(BadLineError, match=f"line {at}"):
            strict_vectors(lines(spark, bad), "f.csv")


def test_file_mode_width(spark):
    df = parsed(lines(spark, ["1,2", "3", "4,5", "6", "7,8,9", "1,1"]), LENIENT)
    got = with_file_mode_width(df).orderBy("line_no").select("ok").collect()
    assert [r["ok"] for r in got] == [True, False, True, False, False, True]
    tie = with_file_mode_width(parsed(lines(spark, ["1,2", "3"]), LENIENT)).orderBy("line_no").collect()
    assert [r["ok"] for r in tie] == [False, True]


def test_text_file_points(spark, scratch):
    path = f"{scratch}/pts.csv"
    with open(path, "w") as fh:
        fh.write("1,2\n3, 4,\n\nx,y\n")
    got = sorted((r["ok"], tuple(r["features"] or ())) for r in read_text_points(spark, path).collect())
    assert got == [(False, ()), (False, ()), (True, (1.0, 2.0)), (True, (3.0, 4.0))]
