"""The command-line batch and stream jobs on small made-up route files."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from skyrank.cli import main


def write_routes(folder: str, name: str, sources: list[str]) -> None:
    # Made-up route lines for the test; the odd one out is an invalid line.
    lines = [f"XX,1,{src},2,DST,3,,0,E90" for src in sources]
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def make_files() -> tuple[str, list[str]]:
    folder = tempfile.mkdtemp(prefix="skyrank-cli-in-")
    first = [f"a{i % 7}" for i in range(180)]
    second = [f"B{i % 3}" for i in range(130)]
    write_routes(folder, "routes-1.dat", first)
    write_routes(folder, "routes-2.dat", second)
    with open(os.path.join(folder, "routes-3.dat"), "w") as f:
        f.write("XX,1,ZZZ,2,DST,3,,x,E90\n")
    return folder, [s.upper() for s in first + second]


def test_cli_batch(spark):
    folder, sources = make_files()
    out = os.path.join(tempfile.mkdtemp(prefix="skyrank-cli-out-"), "top")
    main(["batch", "--input", folder, "--output", out, "--top", "3",
          "--quarantine", out + "-bad"])
    with open(glob.glob(os.path.join(out, "part-*"))[0]) as f:
        lines = f.read().splitlines()
    best = sorted(Counter(sources).items(), key=lambda kc: (-kc[1], kc[0]))[:3]
    assert lines == [f"{k},{c}" for k, c in best]


def test_cli_stream_bounded(spark):
    folder, sources = make_files()
    work = tempfile.mkdtemp(prefix="skyrank-cli-stream-")
    main(["stream", "--input", folder, "--output", f"{work}/out", "--checkpoint", f"{work}/ckpt",
          "--top", "2", "--quarantine", f"{work}/bad", "--partitions", "4", "--bounded"])
    out = spark.read.parquet(f"{work}/out")
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    got = {
        int((r["windowStart"].astimezone(dt.timezone.utc) - start).total_seconds()):
            [(e["airportCode"], e["count"]) for e in r["topAirports"]]
        for r in out.collect()
    }
    expected = {}
    for w in range(-1, len(sources) // 100 + 1):
        counts = Counter(s for i, s in enumerate(sources) if w * 100 <= i < (w + 2) * 100)
        expected[w] = sorted(counts.items(), key=lambda kc: (-kc[1], kc[0]))[:2]
    assert got == expected
    assert spark.read.parquet(f"{work}/bad").filter(F.col("failed_column") == "stops").count() == 1
