"""Physical plans: JVM-side code, broadcast lookup, pruned scans, no product joins."""

from __future__ import annotations

from staylens import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for name in ("country_search_share", "room_type_mix", "nights_stats_all", "conversion_by_volume",
                 "search_contact_pair_list", "searches_duplicates", "contacts_enrich"):
        plan = plan_text(getattr(jobs, name)(spark, folder))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_country_lookup_is_broadcast_and_scan_is_pruned(spark, data_root):
    df = jobs.country_search_share(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "searches" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "filter_neighborhoods" not in schema and "n_guests_min" not in schema
        assert "IsNotNull(ds_checkin)" in line


def test_pair_counts_window_runs_on_aggregated_rows(spark, data_root):
    plan = plan_text(jobs.search_contact_pairs(spark, f"{data_root}/sf0.001"))
    assert "Window" in plan
    assert "SortMergeJoin" not in plan


def test_sorted_listing_sends_stored_columns_only(spark, data_root):
    report = jobs.searches_by_date(spark, f"{data_root}/sf0.001")
    above, below = report._jdf.queryExecution().optimizedPlan().toString().split("Sort [", 1)
    assert "estimated_time" in above and "estimated_time" not in below
