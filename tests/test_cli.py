"""End-to-end CLI tests, from loading an empty lake to publishing a report."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.building import collect_sorted_rows
from wattlake import cli
from wattlake.queries.catalog import get_named_queries
from wattlake.sources.lake import Lake


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_named_queries()
    )


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_named_queries() if f"| `{name}` |" not in readme] == []


def test_query_writes_result(spark, sample_dir, tmp_path):
    cli.main(
        [
            "query",
            "band_spread",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0


def test_load_report_backup_and_restore(spark, sample_dir, lake, tmp_path, capsys):
    cli.main(
        [
            "load-history",
            "--data",
            sample_dir,
            "--lake",
            lake.root,
            "--as-of",
            "2024-10-28",
        ]
    )
    cli.main(
        [
            "report",
            "--lake",
            lake.root,
            "--from",
            "2024-10-01",
            "--to",
            "2024-10-28",
            "--bands",
            "Night=0-7",
        ]
    )
    assert set(
        collect_sorted_rows(
            spark.read.parquet(lake.path("reports/band_cards")), "title"
        )
    ) == {("Night (0-7h)",)}
    for table in ("kpis", "cards", "findings", "recommendations", "charts"):
        assert not spark.read.parquet(lake.path(f"reports/{table}")).isEmpty()

    cli.main(["backup", "--lake", lake.root, str(tmp_path / "backups")])
    restored_lake = Lake(spark, str(tmp_path / "restored"))
    cli.main(
        [
            "restore",
            "--lake",
            restored_lake.root,
            capsys.readouterr().out.splitlines()[-1],
        ]
    )
    assert collect_sorted_rows(restored_lake.history.read()) == collect_sorted_rows(
        lake.history.read()
    )


def test_load_history_fails_without_prices(sample_dir, lake):
    with pytest.raises(SystemExit, match="No series"):
        cli.main(
            [
                "load-history",
                "--data",
                sample_dir,
                "--lake",
                lake.root,
                "--as-of",
                "1999-01-01",
            ]
        )


def test_csv_files_are_merged_in_date_order(lake, tmp_path):
    for run_date, price in [("2024-10-28", 2), ("2024-10-27", 1)]:
        text = f"fecha,hora,precio_kwh,unidad\n2024-10-28,0,{price},EUR/MWh\n"
        (tmp_path / f"prices_{run_date}.csv").write_text(text)
    cli.main(
        ["load-files", str(tmp_path), "--series", "s", "--lake", lake.root, "--strict"]
    )
    assert collect_sorted_rows(lake.daily_stats.read(), "series_id", "avg_price") == [
        ("s", 2)
    ]

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        cli.main(
            [
                "load-files",
                str(tmp_path / "prices_2024-10-29.csv"),
                "--series",
                "s",
                "--lake",
                lake.root,
            ]
        )


@pytest.mark.parametrize("name", cli.STREAMS)
def test_stream_terminates_when_landing_zone_is_empty(sample_dir, lake, name):
    cli.main(
        [
            "stream",
            name,
            "--lake",
            lake.root,
            "--landing",
            lake.path("landing"),
            "--data",
            sample_dir,
        ]
    )
    assert Path(lake.path("checkpoints")).exists()
