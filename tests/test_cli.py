"""The command line lists the jobs of every plan module."""

from __future__ import annotations

import pathlib

from cadence.__main__ import list_jobs, main


def test_lists_jobs():
    jobs = list_jobs()
    assert "activity_reports.top_categories" in jobs
    assert "survey.profile_table" in jobs
    assert not any(name.split(".")[1].startswith("_") for name in jobs)


def test_list_command_prints(capsys):
    main(["list"])
    assert "trends.keyword_means" in capsys.readouterr().out


def test_parameters_are_typed_and_checked():
    import pytest

    from cadence.__main__ import parse_params
    from cadence.plans import activity_reports

    got = parse_params(activity_reports.peak_play_hours, ["lo=2025-03-01", "k=none"])
    assert got == {"lo": "2025-03-01", "k": None}
    assert parse_params(activity_reports.top_contents, ["k=5"]) == {"k": 5}
    with pytest.raises(SystemExit):
        parse_params(activity_reports.daily_active_users, ["lo=2025-03-01"])


def test_report_parameters_change_the_range(spark, sf001):
    from cadence.plans import activity_reports

    narrow = activity_reports.top_contents(spark, sf001, lo="2025-03-10", hi="2025-03-10", k=3)
    assert narrow.count() <= 3
    assert sum(r.play_count for r in narrow.collect()) <= sum(
        r.play_count for r in activity_reports.top_contents(spark, sf001, k=3).collect())


def test_warehouse_commands(spark, scratch_dir, capsys):
    """Made-up files of two days are landed, one is corrected, and the reports follow."""
    from cadence.operators import activity
    from cadence.plans.warehouse import raw_table_name
    from cadence.tables import CATALOG_SCHEMA

    def day_file(zone, day, *rows):
        folder = pathlib.Path(scratch_dir, zone, day)
        folder.mkdir(parents=True)
        head = "user_id,content_id,action,timestamp,device,region,session_id"
        (folder / "log.csv").write_text("\n".join([head, *rows]) + "\n")

    day_file("raw", "2025-03-03", "1,10,play,2025-03-03 10:00:00,tv,EU,s1", "1,10,skip,2025-03-03 10:01:00,tv,EU,s1")
    day_file("raw", "2025-03-04", "2,11,play,2025-03-04 10:00:00,tv,US,s2")
    day_file("new", "2025-03-04", "3,10,play,2025-03-04 11:00:00,tv,EU,s3", "4,10,play,2025-03-04 11:30:00,tv,EU,s4")
    export, root, days = f"{scratch_dir}/export.parquet", f"{scratch_dir}/warehouse", ["--start", "2025-03-03", "--days", "3"]
    spark.createDataFrame([(10, "a", "jazz", 200, "x"), (11, "b", "news", 100, "y")], CATALOG_SCHEMA).write.parquet(export)

    def report(name):
        main(["reports", root, f"{scratch_dir}/reports", "--param", "lo=2025-03-03", "--param", "hi=2025-03-05"])
        return sorted(tuple(r) for r in spark.read.parquet(f"{scratch_dir}/reports/{name}").collect())

    main(["warehouse", f"{scratch_dir}/raw", export, root, *days])
    assert "no file for 2025-03-05" in capsys.readouterr().out
    assert report("top_categories") == [(1, "jazz", 1), (2, "news", 1)]
    main(["reland", f"{scratch_dir}/new", root, "2025-03-04", *days])
    assert report("top_categories") == [(1, "jazz", 3)]
    raw = spark.table(raw_table_name(root))
    assert raw.where("log_date = '2025-03-04'").count() == 2
    from_log = activity.weekly_session_length(raw, "2025-03-03", "2025-03-05")
    assert report("weekly_session_length") == sorted(tuple(r) for r in from_log.collect())
