"""The command line, including runs in separate applications that share only their folders."""

import subprocess
import sys
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import article, utc, write_inputs
from tonewatch import cli
from tonewatch.plans import feed


def run(*arguments) -> str:
    command = [
        sys.executable,
        "-m",
        "tonewatch",
        *map(str, arguments),
        "--master",
        "local[2]",
    ]
    return subprocess.run(
        command,
        cwd=Path(cli.__file__).parents[1],
        check=True,
        capture_output=True,
        text=True,
    ).stdout


def test_options_follow_the_parameters():
    options = cli.build_parser().parse_args(
        ["roll_negative_news_window", "--data-dir", "d", "--since", "2024-02-29"]
    )
    assert (options.job, options.since, options.out_dir) == (
        feed.roll_negative_news_window,
        date(2024, 2, 29),
        None,
    )


def test_a_switch_is_off_unless_it_is_given():
    parser = cli.build_parser()
    command = ["advance_stored_screening", "--data-dir", "d"]
    assert (
        parser.parse_args([*command, "--with-reviews"]).with_reviews
        and not parser.parse_args(command).with_reviews
    )


def test_a_missing_folder_option_is_refused(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["screen_vendors"])
    assert "--data-dir" in capsys.readouterr().err


def test_the_help_lists_every_job():
    listing = cli.build_parser().format_help()
    assert all(name in listing for name in cli.discover_jobs())


def test_rules_reach_the_job(tmp_path):
    articles = [
        article("old", "a", loaded=utc(2023, 1, 1)),
        article("mild", "a", tone=-2),
        article("kept", "a"),
    ]
    folder = write_inputs(tmp_path / "in", news_articles=articles)
    rules = "--as-of", "2024-06-01", "--years", 1, "--threshold=-2.5"
    run(
        "build_negative_news",
        "--data-dir",
        folder,
        "--out-dir",
        tmp_path / "out",
        *rules
    )
    files = list((tmp_path / "out/negative_news").rglob("*.parquet"))
    assert pq.read_table(files)["document_identifier"].to_pylist() == ["kept"]
