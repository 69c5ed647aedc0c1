"""Every job with check SQL gives the same rows as the SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest
from sqlcheck import duckdb_rows, spark_rows

from tandem.plans import baskets, convoys, daily, lines, pairs

CASES = [
    (daily.day_slice, daily.DAY_SLICE_SQL),
    (daily.drop_busiest_roads, daily.DROP_BUSIEST_ROADS_SQL),
    (daily.drop_rare_cars, daily.DROP_RARE_CARS_SQL),
    (daily.prune_sightings, daily.PRUNE_SIGHTINGS_SQL),
    (daily.pruning_report, daily.PRUNING_REPORT_SQL),
    (daily.dedupe_sightings, daily.DEDUPE_SIGHTINGS_SQL),
    (daily.road_volume, daily.ROAD_VOLUME_SQL),
    (daily.car_activity, daily.CAR_ACTIVITY_SQL),
    (daily.busiest_roads, daily.BUSIEST_ROADS_SQL),
    (daily.vehicle_lookup, daily.VEHICLE_LOOKUP_SQL),
    (daily.unknown_road_sightings, daily.UNKNOWN_ROAD_SIGHTINGS_SQL),
    (daily.watchlist_sightings, daily.WATCHLIST_SIGHTINGS_SQL),
    (daily.district_volume, daily.DISTRICT_VOLUME_SQL),
    (pairs.companion_pairs_from_files, pairs.COMPANION_PAIRS_FROM_FILES_SQL),
    (pairs.pruned_companion_pairs, pairs.PRUNED_COMPANION_PAIRS_SQL),
    (convoys.pruned_convoys, convoys.PRUNED_CONVOYS_SQL),
    (convoys.convoys_from_pair_files, convoys.CONVOYS_FROM_PAIR_FILES_SQL),
    (baskets.frequent_cars_from_files, baskets.FREQUENT_CARS_FROM_FILES_SQL),
    (baskets.companion_sets, baskets.COMPANION_SETS_SQL),
    (baskets.closed_companion_sets, baskets.CLOSED_COMPANION_SETS_SQL),
    (baskets.itemset_lines, baskets.ITEMSET_LINES_SQL),
    (daily.write_sightings_by_day, daily.WRITE_SIGHTINGS_BY_DAY_SQL),
    (daily.day_ordered_sightings, daily.DAY_ORDERED_SIGHTINGS_SQL),
    (pairs.encounters, pairs.ENCOUNTERS_SQL),
    (pairs.frequent_encounters, pairs.FREQUENT_ENCOUNTERS_SQL),
    (pairs.pair_counts, pairs.PAIR_COUNTS_SQL),
    (pairs.companion_pairs, pairs.COMPANION_PAIRS_SQL),
    (pairs.unordered_pair_counts, pairs.UNORDERED_PAIR_COUNTS_SQL),
    (pairs.trip_pair_counts, pairs.TRIP_PAIR_COUNTS_SQL),
    (pairs.daily_pair_counts, pairs.DAILY_PAIR_COUNTS_SQL),
    (pairs.top_pairs, pairs.TOP_PAIRS_SQL),
    (pairs.car_companions, pairs.CAR_COMPANIONS_SQL),
    (pairs.car_meetings, pairs.CAR_MEETINGS_SQL),
    (pairs.watchlist_companions, pairs.WATCHLIST_COMPANIONS_SQL),
    (pairs.sightings_summary, pairs.SIGHTINGS_SUMMARY_SQL),
    (pairs.pair_count_lines, pairs.PAIR_COUNT_LINES_SQL),
    (pairs.pair_meeting_days, pairs.PAIR_MEETING_DAYS_SQL),
    (pairs.road_pair_hotspots, pairs.ROAD_PAIR_HOTSPOTS_SQL),
    (pairs.steady_companions, pairs.STEADY_COMPANIONS_SQL),
    (pairs.pruning_losses, pairs.PRUNING_LOSSES_SQL),
    (pairs.shared_journeys, pairs.SHARED_JOURNEYS_SQL),
    (daily.travel_times, daily.TRAVEL_TIMES_SQL),
    (daily.trip_flows, daily.TRIP_FLOWS_SQL),
    (convoys.convoy_routes, convoys.CONVOY_ROUTES_SQL),
    (baskets.headways, daily.HEADWAYS_SQL),
    (baskets.sessions, baskets.SESSIONS_SQL),
    (baskets.baskets, baskets.BASKETS_SQL),
    (baskets.basket_sizes, baskets.BASKET_SIZES_SQL),
    (baskets.largest_baskets, baskets.LARGEST_BASKETS_SQL),
    (baskets.item_support, baskets.ITEM_SUPPORT_SQL),
    (baskets.frequent_cars, baskets.FREQUENT_CARS_SQL),
    (baskets.frequent_car_count, baskets.FREQUENT_CAR_COUNT_SQL),
    (baskets.support_lines, baskets.SUPPORT_LINES_SQL),
    (convoys.convoys, convoys.CONVOYS_SQL),
    (convoys.convoys_all_levels, convoys.CONVOYS_ALL_LEVELS_SQL),
    (convoys.convoy_membership, convoys.CONVOY_MEMBERSHIP_SQL),
    (convoys.convoy_lines, convoys.CONVOY_LINES_SQL),
    (convoys.count_levels, convoys.COUNT_LEVELS_SQL),
    (convoys.read_pair_files, convoys.READ_PAIR_FILES_SQL),
    (lines.parse_sighting_lines, lines.PARSE_SIGHTING_LINES_SQL),
    (lines.parse_sighting_lines_trimmed, lines.PARSE_SIGHTING_LINES_TRIMMED_SQL),
    (lines.parse_sighting_lines_stripped, lines.PARSE_SIGHTING_LINES_STRIPPED_SQL),
    (lines.token_counts, lines.TOKEN_COUNTS_SQL),
    (lines.ingest_sighting_files, lines.INGEST_SIGHTING_FILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert spark_rows(job(spark, data_dir)) == duckdb_rows(sql, data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cloned_plates_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    got = spark_rows(daily.cloned_plates(spark, data_dir))
    want = duckdb_rows(daily.CLONED_PLATES_SQL, data_dir)
    assert got and [r[:5] for r in got] == [r[:5] for r in want]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in want])


def test_quarantine_is_the_rest(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    bad = {tuple(r) for r in lines.quarantine_sighting_lines(spark, data_dir).select("source_file", "line_no", "line").collect()}
    want = {tuple(r) for r in duckdb_rows(lines.QUARANTINE_KEYS_SQL, data_dir)}
    assert bad == want
