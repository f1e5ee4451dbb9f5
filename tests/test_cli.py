import pytest

from fieldpost.cli import main
from fieldpost.jobs import JOBS


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_error_lists_missing_required_arguments(capsys):
    with pytest.raises(SystemExit):
        main(["division_packet_from_csv", "--out", "somewhere"])
    assert "required: --extracts, --directories, --tables" in capsys.readouterr().err


def test_writes_selected_reports_for_as_of_date(spark, awkward_tables, out, capsys):
    main(
        [
            "run_all_reports",
            "--tables",
            awkward_tables,
            "--out",
            str(out),
            "--as-of",
            "2025-02-07",
            "--reports",
            "area",
        ]
    )
    assert [
        path.relative_to(out).as_posix() for path in out.glob("outbox/[!_]*/*")
    ] == ["outbox/report=area/as_of=2025-02-07"]
    [totals] = spark.read.parquet(f"{out}/results/run_all_reports").collect()
    assert totals.n_workbooks == len(list(out.glob("ABM_files_2025-02-07/*.xlsx")))
    assert "n_messages" in capsys.readouterr().out
