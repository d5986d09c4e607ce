"""Tests that the CLI forwards its options and reports failures through its exit code."""

import pytest

from docktide.catalog import discover_queries
from docktide.cli import main
from docktide.sources.store import Store
from tests.support import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())


def test_query_prints_and_saves_result(spark, golden_dir, output_dir, capsys):
    path_args = ["--data", golden_dir, "--output", output_dir]
    assert main(["collection_coverage", *path_args, "--since", "2026-09-09T09:00"]) == 0
    assert "n_snapshots" in capsys.readouterr().out
    assert to_sorted_tuples(
        Store(spark, output_dir).read("collection_coverage"), "n_snapshots"
    ) == [(2,)]
    assert (
        main(
            [
                "sql",
                "select 40 + n_snapshots from collection_coverage",
                "--data",
                output_dir,
            ]
        )
        == 0
    )
    assert "42" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("now", "status"), [("21:16", 0), ("21:17", 1), ("23:00+02:00", 0)]
)
def test_stale_source_returns_nonzero_exit_code(golden_dir, now, status):
    assert (
        main(["source_freshness", "--data", golden_dir, "--as-of", f"2026-09-09T{now}"])
        == status
    )


def test_missing_table_is_usage_error(data_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["episodes", "--data", data_dir])
    assert "no table raw_status" in capsys.readouterr().err
