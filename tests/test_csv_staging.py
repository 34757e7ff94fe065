"""CSV staging against a plain Python reading of the same grammar."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from retailhouse.sources import csv_files

HEADER = "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit"


def brute_force(line: str):
    """(fields, reason) of a line; the carriage return of a CRLF file ends up in the last field."""
    if not line.endswith("\r"):
        return split_line(line)
    fields, reason = split_line(line[:-1])
    return fields and [*fields[:-1], (fields[-1] or "") + "\r"], reason


def split_line(line: str):
    """(fields, reason) by walking the line character by character."""
    fields, i, n = [], 0, len(line)
    reason = None
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    break
                buf.append(line[j])
                j += 1
            if not closed:
                return None, "unclosed quote"
            j += 1
            if j < n and line[j] != ",":
                reason = reason or "text after quote"
                while j < n and line[j] != ",":
                    j += 1
            fields.append("".join(buf))
        else:
            j = i
            while j < n and line[j] != ",":
                j += 1
            fields.append(line[i:j] if j > i else None)
        if j >= n:
            break
        i = j + 1
    if reason:
        return None, reason
    if len(fields) > 21:
        return None, "too many fields"
    if len(fields) < 21:
        return None, "too few fields"
    return fields, None


def _lines():
    # Made-up records, including deliberately malformed ones.
    good = ['1,O-1,1/3/2016,1/5/2016,Ground,C-1,Sam Lee,Retail,US,Alton,Ohio,04301,North,P-1,Home,Desks,"Desk, 48"" oak",100.00,2,0.20,10.00']
    rng = random.Random(7)
    pieces = ['a', '', '"x,y"', '""', '"q""q"', 'é', ' s ', 'ab"c', '"u"v', '"open']
    lines = list(good)
    lines += [good[0] + "\r", good[0].replace(",10.00", ',"10.00"\r'), good[0].replace(",10.00", ',"10.00"\r\r'), good[0].replace(",10.00", ",\r"), good[0].replace(",10.00", ',""\r'), good[0] + ",", good[0].rsplit(",", 1)[0]]
    for _ in range(300):
        k = rng.choice([20, 21, 21, 21, 22])
        lines.append(",".join(rng.choice(pieces) for _ in range(k)))
    return lines


def test_matches_brute_force(spark):
    lines = _lines()
    rows = [("f1.csv", 1, HEADER)] + [("f1.csv", i + 2, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    bad = {r.LineNo: r.Reason for r in csv_files.bad_csv_records(df).collect()}
    good = {r.LineNo: [r[f] for f in csv_files.RAW_FIELDS] for r in csv_files.stage_csv_tolerant(df).collect()}
    for i, line in enumerate(lines):
        fields, reason = brute_force(line)
        if reason:
            assert bad.get(i + 2) == reason, line
        else:
            assert good[i + 2] == fields, line


def test_a_bad_record_rejects_its_file(spark):
    good = _lines()[0]
    rows = [("a.csv", 1, "﻿" + HEADER), ("a.csv", 2, good), ("a.csv", 3, good + ",extra"),
            ("b.csv", 1, HEADER), ("b.csv", 2, good)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    staged = csv_files.stage_csv_strict(df)
    assert [r.FileName for r in staged.collect()] == ["b.csv"]
    assert staged.first().product_name == 'Desk, 48" oak'
    rejected = csv_files.rejected_csv_files(df).first()
    assert (rejected.FileName, rejected.FirstBadLine) == ("a.csv", 3)
    assert csv_files.stage_csv_tolerant(df).where(F.col("FileName") == "a.csv").count() == 1


def test_lines_of_very_many_fields_are_listed(spark):
    lines = [("f", 1, "header"), ("f", 2, "," * 100_000), ("f", 3, '"a",' * 100_000 + "b"), ("f", 4, '"a",' * 100_000 + '"b'), ("f", 5, '"a",' * 100_000 + '"b"c')]
    found = csv_files.bad_csv_records(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert {r.LineNo: r.Reason for r in found.collect()} == {
        2: "too many fields", 3: "too many fields", 4: "unclosed quote", 5: "text after quote"}


def test_quoted_last_fields_of_crlf_files_are_good(spark):
    # made-up record with every field in quotes
    line = ",".join(f'"{v}"' for v in "1,O-1,1/3/2016,1/5/2016,Ground,C-1,Sam,Retail,US,Alton,Ohio,04301,North,P-1,Home,Desks,Desk,100.00,2,0.20,10.00".split(","))
    df = spark.createDataFrame([("f", 1, HEADER + "\r"), ("f", 2, line + "\r")], "file_name string, line_no bigint, line string")
    assert csv_files.bad_csv_records(df).isEmpty()
    assert csv_files.stage_csv_strict(df).first().profit == "10.00\r"
