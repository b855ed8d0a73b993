"""Readers and exports that must not change what was written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from subsight.functions.money import percentage
from subsight.sources.exports import NotCsvError, read_failed_payments_csv, read_subscriber_exports
from subsight.sources.report_csv import export_report_csv, read_report_csv


def test_percentages_are_rounded_once(spark):
    df = spark.sql("select * from values (1234500001, 10000000000), (12345, 100000), (12355, 100000), (1, 0), (1, 3) t(part, whole)")
    got = [str(r[0]) for r in df.select(percentage(F.col("part"), F.col("whole"))).collect()]
    assert got == ["12.35", "12.34", "12.36", "None", "33.33"]


def test_report_text_survives_the_round_trip(spark, scratch_dir):
    # Made-up labels with blanks, quotes and a line break.
    rows = [(0, "x "), (1, ""), (2, None), (3, 'a "b", c'), (4, "two\nlines"), (5, " y")]
    path = os.path.join(scratch_dir, "report")
    export_report_csv(spark.createDataFrame(rows, "n int, label string"), path, {"N": F.col("n").cast("string"), "Label": "label"}, ["n"])
    assert [(int(r["N"]), r["Label"]) for r in read_report_csv(spark, path).orderBy("N").collect()] == rows


def test_exports_keep_every_column_and_exact_text(spark, scratch_dir):
    # Made-up exports; the second has its columns in another order and lacks one.
    files = {"one.csv": "id,reason,extra\na, plan ,1\n", "two.csv": "reason,id\nplan,a\n"}
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write(text)
    rows = read_subscriber_exports(spark, [os.path.join(scratch_dir, n) for n in files]).collect()
    assert {(r["id"], r["reason"], r["extra"]) for r in rows} == {("a", " plan ", "1"), ("a", "plan", None)}
    with pytest.raises(NotCsvError):
        read_failed_payments_csv(spark, [os.path.join(scratch_dir, "one.CSV")])
