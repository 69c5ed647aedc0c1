from __future__ import annotations

import pytest

from tandem.__main__ import find_job, main, setting


def test_threshold_must_be_a_whole_number():
    with pytest.raises(SystemExit) as err:
        main(["companion_pairs", "/nowhere", "--more-than", "2.5"])
    assert "whole number" in str(err.value)


def test_unknown_job_and_misplaced_options():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit) as err:
        main(["road_volume", "/nowhere", "--out", "/tmp/x"])
    assert "writes no files" in str(err.value)
    with pytest.raises(SystemExit) as err:
        main(["road_volume", "/nowhere", "--more-than", "3"])
    assert "takes no threshold" in str(err.value)
    with pytest.raises(SystemExit) as err:
        main(["road_volume", "/nowhere", "--text", "/tmp/x"])
    assert "reads no text files" in str(err.value)


def test_jobs_are_found_by_name():
    assert find_job("companion_pairs").__name__ == "companion_pairs"
    assert find_job("convoys_from_pair_files").__name__ == "convoys_from_pair_files"


def test_any_parameter_can_be_set():
    job = find_job("companion_sets")
    assert [setting(job, t) for t in ("min_support=0.05", "partitions=3", "drop_last_session=true", "out=/a=b")] == [
        ("min_support", 0.05), ("partitions", 3), ("drop_last_session", True), ("out", "/a=b")
    ]
    with pytest.raises(SystemExit):
        setting(job, "spark=1")
