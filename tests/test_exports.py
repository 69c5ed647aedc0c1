from __future__ import annotations

from tandem.plans import baskets, convoys, lines, pairs


def test_chain_from_text_exports(spark, tmp_path):
    # camera lines made up for the test: cars 1 and 2 meet three times, car 3 is alone
    export, out = tmp_path / "export", str(tmp_path / "out")
    export.mkdir()
    (export / "a.csv").write_text("1,10,1000\n2,10,1050\n,10,1060\n1,11,2000\n")
    (export / "b.csv").write_text("2,11,2089\n3,11,2500\n1,12,3000\n2,12,3001\n")

    def lines(part):
        files = sorted(p for p in (tmp_path / "out" / part).iterdir() if p.name.startswith("part-"))
        return b"".join(p.read_bytes() for p in files)

    for run in (1, 2):
        got = convoys.convoys_from_exports(spark, str(export), more_than=2, out=out, mode="append").collect()
        assert [tuple(r) for r in got] == [(3, 1, [1, 2])]
        assert lines("result-all") == b"[1,2,3]\r\n[2,1,3]\r\n"
        assert lines("merge/tuples") == b"[1,2]3\n" * run


def test_written_pair_file_feeds_the_merge(spark, tmp_path):
    # camera lines made up for the test: cars 1 and 2 meet three times, 3 and 4 twice
    export = tmp_path / "export"
    export.mkdir()
    (export / "a.csv").write_bytes(b"1,10,1000\r\n2,10,1050\r\n1,11,2000\r\nno sighting\r\n3,15,1000\r\n4,15,1001\r\n")
    (export / "b.csv").write_bytes(b"2,11,2089\n1,12,3000\n2,12,3001\n3,16,1000\n4,16,1001")
    nowhere, text, out = "/nowhere", str(export), str(tmp_path / "out")

    found = pairs.companion_pairs_from_files(spark, nowhere, 1, out=out, text_path=text)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2, 3), (2, 1, 3), (3, 4, 2), (4, 3, 2)]
    merged = convoys.convoys_from_pair_files(spark, nowhere, text_path=f"{out}/result-all")
    assert sorted(tuple(r) for r in merged.collect()) == [(2, 3, [3, 4]), (3, 1, [1, 2])]
    assert convoys.read_pair_files(spark, nowhere, text_path=f"{out}/result-all").count() == 4

    supports = baskets.frequent_cars_from_files(spark, nowhere, 2, text_path=text)
    assert {r["car"]: r["support"] for r in supports.collect()} == {"1": 2, "2": 2, "3": 2, "4": 2}
    table = lines.ingest_sighting_files(spark, nowhere, str(tmp_path / "table"), text)
    assert table.count() == 10
    assert lines.ingest_sighting_files(spark, nowhere, str(tmp_path / "table"), text).count() == 10
