from __future__ import annotations

from tandem.plans.lines import ingest_lines, ingest_sighting_files

# Export files as cameras write them (made up for the test): a header, a repeat
# within a file, the same sighting in two files, and a file delivered twice.
FILES = {
    "export/2026-03-01/cam-a.csv": ["car,road,time", "1,10,1772323200", "2,10,1772323210", "1,10,1772323200"],
    "export/2026-03-01/cam-b.csv": ["2,10,1772323210\r", "3,11,1772409700", "bad line"],
    "export/2026-03-02/cam-c.csv": ["4,12,1772409600", ""],
}


def lines_of(spark, names, twice=()):
    rows = []
    for name in names:
        for i, line in enumerate(FILES[name]):
            rows.append((name, i + 1, line))
            if name in twice:
                rows.append((name, i + 1, line))
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def table_rows(df):
    return sorted((r["car_id"], r["road_id"], r["ts"], str(r["day"])) for r in df.collect())


def test_all_at_once_equals_file_by_file_and_reruns(spark, tmp_path):
    names = sorted(FILES)
    once = table_rows(ingest_lines(spark, lines_of(spark, names, twice={names[0]}), str(tmp_path / "a")))
    assert once == [
        (1, 10, 1772323200, "2026-03-01"),
        (2, 10, 1772323210, "2026-03-01"),
        (3, 11, 1772409700, "2026-03-02"),
        (4, 12, 1772409600, "2026-03-02"),
    ]
    target = str(tmp_path / "b")
    for name in reversed(names):
        ingest_lines(spark, lines_of(spark, [name]), target)
    again = ingest_lines(spark, lines_of(spark, names), target)  # a rerun adds nothing
    assert table_rows(again) == once
    quarantine = spark.read.parquet(f"{target}/quarantine").collect()
    assert sorted((r["source_file"], r["line_no"]) for r in quarantine) == [
        ("export/2026-03-01/cam-a.csv", 1), ("export/2026-03-01/cam-b.csv", 3),
    ]


def test_time_without_a_date_is_quarantined(spark, tmp_path):
    # a time in microseconds, made up for the test
    lines = spark.createDataFrame([("f", 1, "1,10,1772323200000000"), ("f", 2, "1,10,1772323200")], "source_file string, line_no bigint, line string")
    assert table_rows(ingest_lines(spark, lines, str(tmp_path / "d"))) == [(1, 10, 1772323200, "2026-03-01")]
    bad = spark.read.parquet(str(tmp_path / "d" / "quarantine")).collect()
    assert [(r["line_no"], r["reason"]) for r in bad] == [(1, "time has no date")]


def test_restart_after_partial_load(spark, tmp_path):
    names = sorted(FILES)
    target = str(tmp_path / "c")
    ingest_lines(spark, lines_of(spark, names[:1]), target)
    # a stop after rows were appended but before the file list was written: the
    # file is loaded again and nothing is doubled
    lines = lines_of(spark, names[:2])
    spark.createDataFrame([], "source_file string").write.mode("overwrite").parquet(f"{target}/loaded_files")
    got = table_rows(ingest_lines(spark, lines, target))
    assert len(got) == len(set(got)) == 3


def test_rerun_on_real_exports_adds_nothing(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    target = str(tmp_path / "real")
    first = sorted(tuple(r) for r in ingest_sighting_files(spark, data_dir, target).collect())
    again = sorted(tuple(r) for r in ingest_sighting_files(spark, data_dir, target).collect())
    assert first == again and len(first) == len(set(first)) > 0
    quarantined = spark.read.parquet(f"{target}/quarantine")
    assert quarantined.count() == quarantined.dropDuplicates(["source_file", "line_no"]).count()
