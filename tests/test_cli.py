"""Tests that the CLI exposes every job and query and forwards their options."""

from collections import Counter
from datetime import timedelta

import pytest

from storepulse import cli
from storepulse.operators.windows import Windows
from storepulse.queries.catalog import discover_queries
from storepulse.streaming.job import RunOptions
from tests.support import START_S, collect_rows, write_lines


def parse_arguments(command_line: str) -> dict:
    parsed_args = vars(cli.build_parser().parse_args(command_line.split()))
    return cli.get_command_kwargs(parsed_args["function"], parsed_args)


def test_options_are_parsed_into_kwargs():
    assert parse_arguments(
        "hot-pages --source in --output out --window 2m --top 7 --live --no-finish --every 500ms"
    ) == {
        "source": "in",
        "output": "out",
        "windows": Windows(timedelta(minutes=2), timedelta(seconds=5)),
        "delay": timedelta(seconds=1),
        "lateness": timedelta(minutes=1),
        "top": 7,
        "options": RunOptions(
            live=True, finish=False, every=timedelta(milliseconds=500)
        ),
    }


def test_client_options_are_forwarded():
    kwargs = parse_arguments(
        "audit-topic --source kafka://a:1 --output out --client-options kafka.client.id=a=b x=1"
    )
    assert kwargs["client_options"] == {"kafka.client.id": "a=b", "x": "1"}


@pytest.mark.parametrize(
    "command_line",
    ["page-views --source in", "page-views --source a --output b --size 5"],
)
def test_invalid_options_are_rejected(command_line):
    with pytest.raises(SystemExit):
        parse_arguments(command_line)


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for command in (
        [],
        ["query"],
        *([name] for name in cli.JOBS),
        *(["query", name] for name in discover_queries()),
    ):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert capsys.readouterr().out.startswith("usage: storepulse")


def test_job_command_prints_results(spark, tmp_path, capsys):
    write_lines(
        tmp_path / "in" / "1.log",
        [f"{user},7,1,pv,{START_S}" for user in ("7", "007", "8")],
    )
    cli.main(
        f"unique-visitors --source {tmp_path}/in --output {tmp_path}/out --size 1m --show 5".split()
    )
    assert (
        'unique_visitors> {"metric":"uv","window_end":"2024-01-01T00:01:00.000Z","cnt":2}'
        in capsys.readouterr().out
    )


def test_query_command_saves_results(spark, hostile_dir, tmp_path):
    cli.main(
        f"query pv_hourly --data-dir {hostile_dir} --save {tmp_path}/result".split()
    )
    saved_rows = collect_rows(spark.read.parquet(f"{tmp_path}/result"))
    assert (
        saved_rows
        == collect_rows(discover_queries()["pv_hourly"](spark, hostile_dir))
        != Counter()
    )
