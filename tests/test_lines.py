from __future__ import annotations

import collections
from tandem.sources.sinks import write_pair_file

# Export lines as cameras write them, clean and dirty (made up for the test).
LINES = [
    "1,10,1000",          # clean
    "1,10,1000;",         # trailing ';'
    "1,10,1000,x",        # a fourth field
    "1, 10, 10 00",       # a space inside a number
    "007,10,1000",        # leading zeros
    "1,10",               # too few fields
    "car,road,time",      # header
    " 2 ,20, 2000 \r",    # spaces at the ends and a CRLF ending
    "3,30,3000\r\r",      # two carriage returns: only one is removed
    "",                   # empty
    "\r",                 # empty once the CR is removed
    ",5,6",               # empty car
    "-1,5,6",             # a sign
    "4,40,12:00:00",      # a clock time
    "5,50,1234567890123456789",  # 19 digits
    "6,60,77\n",          # a stray newline after the digits
]


def lines_df(spark, lines):
    return spark.createDataFrame(
        [("f.csv", i + 1, x) for i, x in enumerate(lines)], "source_file string, line_no bigint, line string"
    )


def test_pair_file_is_one_sorted_file(spark, tmp_path):
    import os

    pairs = spark.createDataFrame(
        [(i, i + 1, (i * 37) % 11 + 21) for i in range(200)], "car_id1 bigint, car_id2 bigint, repeat_num bigint"
    ).repartition(5)
    write_pair_file(pairs, str(tmp_path / "pairs"))
    parts = [p for p in os.listdir(tmp_path / "pairs") if p.startswith("part-")]
    assert len(parts) == 1
    text = (tmp_path / "pairs" / parts[0]).read_bytes().decode()
    lines = text.split("\r\n")
    assert lines[-1] == "" and all(lines[:-1])
    counts = [int(x.strip("[]").split(",")[2]) for x in lines[:-1]]
    assert counts == sorted(counts, reverse=True) and len(counts) == 200
