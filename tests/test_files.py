from __future__ import annotations

import datetime as dt

import pytest
from tandem.sources.tables import read_text_files


def write_text(path, name, text):
    path.mkdir(parents=True, exist_ok=True)
    (path / name).write_bytes(text.encode())


def test_large_files_are_read_in_blocks_with_exact_line_numbers(spark, tmp_path):
    # lines of uneven length, some empty, made up for the test
    texts = {name: [f"{name}{i}" * (i % 7) for i in range(1, n)] for name, n in (("a", 3000), ("b", 40), ("c", 1))}
    for name, lines in texts.items():
        write_text(tmp_path / "in", name, "".join(f"{line}\r\n" for line in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(str(tmp_path / "in")).rdd.getNumPartitions() > 5
        got = read_text_files(spark, str(tmp_path / "in")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["source_file"][-1], r["line_no"], r["line"]) for r in got) == [
        (name, i, f"{line}\r") for name, lines in texts.items() for i, line in enumerate(lines, 1)
    ]
