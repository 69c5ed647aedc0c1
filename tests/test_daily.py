from __future__ import annotations

import datetime as dt


def test_reasons_normalize_unicode_white_space(spark):
    from tandem.plans.daily import watchlist_reasons

    # operator notes made up for the test, with tabs, no-break and ideographic spaces
    raw = ["Stolen ", "STOLEN", "\tstolen ", "Unpaid　 Tolls", "unpaid tolls", "RÉCLAMATION"]
    wl = spark.createDataFrame([(1, r) for r in raw] + [(None, "x")], "car_id bigint, reason string")
    got = watchlist_reasons(wl).collect()
    want = sorted({" ".join(r.lower().split()) for r in raw})
    assert [(r["car_id"], r["reasons"]) for r in got] == [(1, want)]
    assert want == ["réclamation", "stolen", "unpaid tolls"]
