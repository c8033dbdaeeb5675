import pytest

from galeray import cli
from galeray.plans.catalog import queries


def run_cli(spark, *args):
    return cli.run_command(
        spark, cli.build_parser().parse_args([str(arg) for arg in args])
    )


def test_list_prints_every_query_with_a_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(queries())
    assert all(len(line.split()) > 3 for line in lines)


def test_passes_cli_options_to_job(spark, sample, tmp_path):
    summary_df = run_cli(
        spark, "revenue", sample, tmp_path, "--shares", "0.5", "--test-only"
    )
    assert {
        (row.fixed_share_assumption, row.stage) for row in summary_df.collect()
    } == {(0.5, "test")}


def test_rejects_unknown_stage():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["dataset", "in", "out", "--skip", "weather"])
