"""Route-file parsing and the schema registry."""

from __future__ import annotations

import csv
import io
import os
import tempfile

import pytest

from skyrank.plans.quality import feed_file_quality
from skyrank.sources.tables import feed_lines, file_stream_reader
from tests.conftest import data_dir

# Made-up feed lines, one for each way a line can look.
LINES = [
    "K7,12,QAD,501,LUM,502,,0,J41",
    'K7,12,"Field, East",501,LUM,502,Y,1,"J41, leased"',
    "",
    'K7,"",VOS,"",LUM,502,"",3,""',
    "K7,12,ZIR,501,LUM,\\N,,4",
    "K7,2.5,TAB,501,LUM,9999999999,Y,few,,tenth",
    "K7,12,CUT",
]


def write_file(lines) -> str:
    folder = tempfile.mkdtemp(prefix="skyrank-csv-")
    with open(os.path.join(folder, "routes.dat"), "w", newline="") as f:
        f.write("\n".join(lines))
    return folder


def test_many_files_are_listed_in_few_tasks(spark):
    file_stream_reader(spark)
    tasks = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    assert int(tasks) == spark.sparkContext.defaultParallelism


def python_parse(line):
    fields = next(csv.reader(io.StringIO(line)))
    return fields


def test_feed_file_quality_matches_python_csv(spark):
    folder = data_dir("odd")
    lines = feed_lines(spark, folder)
    got = {r["feed_file"]: tuple(r)[1:] for r in feed_file_quality(lines).collect()}
    expected = {}
    for r in lines.select("feed_file", "line").collect():
        total, blank, short, long_, invalid, valid = expected.get(r["feed_file"], (0,) * 6)
        total += 1
        if r["line"] == "":
            blank += 1
        else:
            fields = python_parse(r["line"])
            short += len(fields) < 9
            long_ += len(fields) > 9
            fields = (fields + [None] * 9)[:9]
            fields = [None if f in ("", "\\N") else f for f in fields]
            stops = fields[7]
            ok = (fields[0] is not None and fields[2] is not None and fields[4] is not None
                  and stops is not None and stops.lstrip("-").isdigit()
                  and stops.count("-") <= int(stops.startswith("-"))
                  and -2**31 <= int(stops) < 2**31)
            valid += ok
            invalid += not ok
        expected[r["feed_file"]] = (total, blank, short, long_, invalid, valid)
    assert got == expected


def python_schema_fields(schema_id, text):
    """Brute-force reading of one registry entry with Python's json module."""
    import json
    import re

    primitives = {"string": "string", "int": "int", "long": "bigint", "float": "float",
                  "double": "double", "boolean": "boolean"}
    stripped = re.sub(r'("(?:[^"\\]|\\.)*")|/\*.*?\*/', lambda m: m.group(1) or "", text,
                      flags=re.S)
    rejected = [(schema_id, False, None, None, None, None)]
    try:
        root = json.loads(stripped)
    except ValueError:
        return rejected
    if not isinstance(root, dict) or root.get("type") != "record":
        return rejected
    fields = root.get("fields")
    if not isinstance(fields, list):
        return rejected
    out, names = [], []
    for i, field in enumerate(fields, start=1):
        t, nullable = field.get("type"), False
        if isinstance(t, list):
            others = [x for x in t if x != "null"]
            if len(t) != 2 or len(others) != 1 or not isinstance(others[0], str):
                return rejected
            t, nullable = others[0], True
        elif isinstance(t, dict):
            if "logicalType" in t:
                return rejected
            t = t.get("type")
        if not isinstance(t, str) or t not in primitives or not isinstance(field.get("name"), str):
            return rejected
        names.append(field["name"])
        out.append((schema_id, True, i, field["name"], primitives[t], nullable))
    if len(set(names)) != len(names):
        return rejected
    return out
