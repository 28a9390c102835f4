"""End-to-end tests for the batch jobs and the CLI."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from milepost.cli import main
from milepost.jobs import archive, late_uploads, loading
from milepost.jobs.late_uploads import STORED_ALERTS, STORED_FINES
from milepost.queries import reports as report_queries
from milepost.schema import REPORT_FIELDS
from milepost.sources.tables import load_reports, load_table, load_uploads
from milepost.sources.text import parse_lines, read_numbered_reports, scan_lines
from milepost.streaming.accidents import IncidentBoard
from milepost.streaming.feed import TextFeed
from tests.support import Report, make_reports_df, rows, make_df, parse_track

STOP_REPORTS = parse_track("870 900 930 960 990", vid=3, spd=0)
PASS_REPORTS = [
    r._replace(pos=r.seg * 5280)
    for r in parse_track("800:52 830:53{spd=95} 860:54 890:55 920:56")
]
EXPECTED_OUTPUTS = {
    "speedfines.csv": ["830,1,0,53,0,95"],
    "avgspeedfines.csv": ["800,920,1,0,0,75.0"],
    "accidents.csv": ["870,960,3,0,26,0,139158", "900,990,3,0,26,0,139158"],
}


def write_feed(path: Path, reports: list[Report], *malformed_lines: str) -> str:
    """Write reports to a feed file, followed by any synthetic malformed lines."""
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in [*map(Report.line, reports), *malformed_lines])
    )
    return str(path)


def read_output_lines(output_dir: Path) -> dict[str, list[str]]:
    def read_lines(output: Path) -> list[str]:
        files = [output] if output.is_file() else output.rglob("part-*.csv")
        return sorted(line for file in files for line in file.read_text().splitlines())

    return {output.name: read_lines(output) for output in output_dir.glob("[!._]*")}


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_reports_writes_three_files_and_overwrites_on_rerun(self, tmp_path):
        out = tmp_path / "out"
        main(
            [
                "reports",
                write_feed(tmp_path / "feed.csv", STOP_REPORTS + PASS_REPORTS),
                str(out),
            ]
        )
        assert read_output_lines(out) == EXPECTED_OUTPUTS
        main(["reports", write_feed(tmp_path / "feed.csv", STOP_REPORTS), str(out)])
        assert read_output_lines(out) == {
            **EXPECTED_OUTPUTS,
            "speedfines.csv": [],
            "avgspeedfines.csv": [],
        }
        assert all((out / name).is_file() for name in EXPECTED_OUTPUTS)

    def test_malformed_line_fails_the_job_unless_skipped(self, tmp_path):
        out = tmp_path / "out"
        main(
            [
                "reports",
                write_feed(tmp_path / "good.csv", STOP_REPORTS + PASS_REPORTS),
                str(out),
            ]
        )
        malformed_feed = write_feed(
            tmp_path / "damaged.csv", STOP_REPORTS, "not a report"
        )
        with pytest.raises(PySparkException, match="not a report"):
            main(["reports", malformed_feed, str(out)])
        assert read_output_lines(out) == EXPECTED_OUTPUTS
        main(
            [
                "reports",
                malformed_feed,
                str(tmp_path / "parts"),
                "--skip-malformed",
                "--parts",
            ]
        )
        assert (
            read_output_lines(tmp_path / "parts")["accidents.csv"]
            == EXPECTED_OUTPUTS["accidents.csv"]
        )

    def test_line_order_sorts_files_by_name(self, tmp_path):
        write_feed(tmp_path / "in" / "a.csv", parse_track("30"))
        write_feed(tmp_path / "in" / "b.csv", parse_track("0 60 90"))
        main(["reports", str(tmp_path / "in"), str(tmp_path / "out"), "--line-order"])
        assert read_output_lines(tmp_path / "out")["accidents.csv"] == [
            "30,90,1,0,26,0,139158"
        ]

    def test_watch_preserves_pass_and_stop_state_across_files_and_runs(self, tmp_path):
        inbox, out = tmp_path / "inbox", tmp_path / "out"
        write_feed(inbox / "1.csv", STOP_REPORTS[:3] + PASS_REPORTS[:2])
        main(["watch", str(inbox), str(out), "--once"])
        assert read_output_lines(out) == {
            **EXPECTED_OUTPUTS,
            "avgspeedfines.csv": [],
            "accidents.csv": [],
        }
        write_feed(inbox / "2.csv", STOP_REPORTS[3:])
        write_feed(inbox / "3.csv", PASS_REPORTS[2:])
        for _ in range(2):
            main(["watch", str(inbox), str(out), "--final", "--max-files", "1"])
            assert read_output_lines(out) == EXPECTED_OUTPUTS

    @pytest.mark.parametrize("wait", [[], ["--wait", "900"]])
    def test_watch_does_not_lose_late_reports(self, spark, tmp_path, wait):
        inbox = tmp_path / "inbox"
        out = tmp_path / "out"
        late = [PASS_REPORTS[2], STOP_REPORTS[0]]
        write_feed(
            inbox / "1.csv",
            [
                r
                for r in STOP_REPORTS + PASS_REPORTS + parse_track("2900:52")
                if r not in late
            ],
        )
        main(["watch", str(inbox), str(out), "--once", *wait])
        write_feed(inbox / "2.csv", late)
        main(["watch", str(inbox), str(out), "--final", *wait])
        if wait:
            assert read_output_lines(out)["avgspeedfines.csv"] == []
            assert (
                rows(spark.read.parquet(str(out / "late_reports")), *REPORT_FIELDS)
                == late
            )
        else:
            assert read_output_lines(out) == EXPECTED_OUTPUTS

    def test_watch_in_line_order_matches_batch_job(self, tmp_path):
        inbox, stream_dir, batch_dir = (
            str(tmp_path / name) for name in ("inbox", "live", "batch")
        )
        write_feed(tmp_path / "inbox" / "b.csv", STOP_REPORTS[:1] + PASS_REPORTS[:2])
        write_feed(tmp_path / "inbox" / "a.csv", STOP_REPORTS[3:])
        main(["watch", inbox, stream_dir, "--line-order", "--once"])
        write_feed(
            tmp_path / "inbox" / "c.csv",
            STOP_REPORTS[1:3] + PASS_REPORTS[2:],
            "not a report",
        )
        with pytest.raises(PySparkException, match="not a report"):
            main(["watch", inbox, stream_dir, "--line-order", "--final"])
        main(
            ["watch", inbox, stream_dir, "--line-order", "--final", "--skip-malformed"]
        )
        main(["reports", inbox, batch_dir, "--line-order", "--skip-malformed"])
        assert (
            read_output_lines(Path(stream_dir))
            == read_output_lines(Path(batch_dir))
            != EXPECTED_OUTPUTS
        )
        assert all(read_output_lines(Path(stream_dir)).values())

    def test_watch_runs_selected_jobs(self, spark, tmp_path):
        inbox, out = tmp_path / "inbox", tmp_path / "out"
        write_feed(inbox / "1.csv", STOP_REPORTS * 2)
        jobs = ["clean_reports", "incident_board"]
        main(["watch", str(inbox), str(out), "--final", "--jobs", *jobs])
        assert (
            rows(spark.read.parquet(str(out / "clean_reports")), *REPORT_FIELDS)
            == STOP_REPORTS
        )
        incidents_df = IncidentBoard(
            TextFeed(spark, str(inbox), str(out)), str(out)
        ).result()
        assert rows(incidents_df, "n_reports", "status") == [(10, "open")]

    def test_query_writes_result_to_parquet(self, spark, awkward_dir, tmp_path):
        main(["query", "speed_limit_sweep", awkward_dir, "--output", str(tmp_path)])
        assert (
            spark.read.parquet(str(tmp_path / "speed_limit_sweep.parquet")).count()
            == 14
        )

    def test_list_prints_query_descriptions(self, capsys):
        main(["list"])
        assert (
            "speed_fines: A fine for every report above 90 mph"
            in capsys.readouterr().out
        )


def test_speed_fines_query_writes_headerless_csv(spark, awkward_dir, tmp_path):
    for _ in range(2):
        fines = rows(report_queries.speed_fines(spark, awkward_dir, str(tmp_path)))
    lines = sorted(",".join(map(str, fine)) for fine in fines)
    assert read_output_lines(tmp_path) == {"speedfines.csv": lines}


def test_reports_are_numbered_in_order_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    for name, times in {
        "a": range(5),
        "b": range(5, 300),
        "c": range(300, 310),
    }.items():
        write_feed(tmp_path / f"{name}.csv", list(map(Report, times)), "junk")
    reports = read_numbered_reports(session, str(tmp_path), skip_malformed=True)
    assert rows(reports, "arrival_no", "time") == [(i, i) for i in range(310)]


def test_failed_strict_parse_preserves_existing_table(spark, tmp_path):
    loading.load_lines(
        make_df(spark, [(STOP_REPORTS[0].line(),)], "line STRING"), str(tmp_path)
    )
    with pytest.raises(PySparkException, match="wrong_arity"):
        loading.load_lines(make_df(spark, [("",)], "line STRING"), str(tmp_path))
    assert rows(spark.read.parquet(str(tmp_path / "reports")), "event_ms") == [
        (870_000,)
    ]


def test_interrupted_incremental_load_ingests_exactly_once(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    out = str(tmp_path / "out")
    write_feed(inbox / "a.csv", parse_track("0 0 3600"), "junk")
    main(["load", str(inbox), out])

    write_feed(inbox / "b.csv", parse_track("30 7200"), "more junk")
    with monkeypatch.context() as patched:
        patched.setattr(loading, "malformed", lambda _: 1 / 0)
        with pytest.raises(PySparkException):
            loading.load_new_files(spark, str(inbox), out)

    write_feed(inbox / "c.csv", parse_track("60"))
    for _ in range(2):
        loading.load_new_files(spark, str(inbox), out)
    assert rows(loading.read_hourly_table(spark, out), "file_name", "time") == [
        *(("a.csv", time) for time in (0, 0, 3600)),
        *(("b.csv", time) for time in (30, 7200)),
        ("c.csv", 60),
    ]
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert rows(quarantined, "file_name", "line") == [
        ("a.csv", "junk"),
        ("b.csv", "more junk"),
    ]
    assert len(list(Path(out).glob("reports/hour_no=*"))) == 3


def test_export_can_be_read_as_a_feed(spark, tmp_path):
    reports = parse_track("0 0 30{xway=1}") + [Report(-5, xway=-1, spd=-1)]
    archive.export_feed(make_reports_df(spark, parse_track("0", xway=9)), str(tmp_path))
    archive.export_feed(make_reports_df(spark, reports), str(tmp_path))
    partition_dirs = sorted(path.name for path in tmp_path.glob("export/highway=*"))
    assert partition_dirs == ["highway=-1", "highway=0", "highway=1"]
    parsed = parse_lines(scan_lines(spark.read, tmp_path / "export"))
    assert rows(parsed, *REPORT_FIELDS) == sorted(reports)


def test_validation_writes_each_report_to_exactly_one_partition(
    spark, awkward_dir, tmp_path
):
    reports = load_table(spark, awkward_dir, "position_reports")
    violations = archive.validate_reports(reports, str(tmp_path))
    valid_rows, invalid_rows = (
        rows(
            spark.read.parquet(str(tmp_path / "screened" / f"verdict={verdict}")),
            "arrival_no",
        )
        for verdict in ("clean", "faulty")
    )
    assert invalid_rows == rows(violations.select("arrival_no").distinct())
    assert sorted(valid_rows + invalid_rows) == rows(reports, "arrival_no")


def test_partial_and_repeated_merges_match_single_merge(spark, awkward_dir, tmp_path):
    reports = load_reports(spark, awkward_dir)
    uploads = load_uploads(spark, awkward_dir)

    def run_merges(dir_name: str, *batches) -> list[tuple]:
        out = str(tmp_path / dir_name)
        late_uploads.store_live_reports(reports, out)
        for batch in batches:
            merged_df = late_uploads.merge_uploads(batch, out)
        return rows(merged_df)

    assert run_merges("once", uploads) == run_merges(
        "often", uploads.filter("time < 0"), uploads, uploads
    )


@pytest.mark.parametrize(
    "stored", [STORED_FINES, STORED_ALERTS], ids=lambda stored: stored.name
)
def test_restatement_is_idempotent(spark, awkward_dir, tmp_path, stored):
    reports = load_reports(spark, awkward_dir)
    uploads = load_uploads(spark, awkward_dir)
    out = str(tmp_path)
    versions = [
        stored.store(reports, out),
        *(stored.restate(reports, uploads, out) for _ in "12"),
    ]
    before, after_first, after_second = (
        rows(stored.table(spark, out).read(version)) for version in versions
    )
    assert before != after_first == after_second


def test_late_uploads_insert_update_and_delete_fines(spark, tmp_path):
    pass_spec = "0:52 30:53 60:54 90:55 120:56"
    live = parse_track("0:52 30:53 90:55 120:56") + [
        r for v in (2, 3, 4) for r in parse_track(pass_spec, vid=v)
    ]
    late = (
        parse_track("60:54")
        + parse_track("150:56", vid=2, spd=40)
        + parse_track("45:53", vid=3, spd=0)
    )
    reports = make_reports_df(spark, live)
    out = str(tmp_path)
    STORED_FINES.store(reports, out)
    STORED_FINES.restate(reports, make_reports_df(spark, late * 2), out)
    fines = rows(STORED_FINES.table(spark, out).read(), "vid", "time2", "avg_spd")
    assert fines == [(1, 120, 70.0), (2, 150, 65.0), (4, 120, 70.0)]
