"""Tests for the CLI and for documentation coverage of jobs and columns."""

import inspect
from pathlib import Path

import pytest

from shelflake.__main__ import build_parser, main
from shelflake.jobs import discover_jobs
from shelflake.lake import Lake
from shelflake.refresh import LAYER_TABLES
from tests.support import run_reference_query

DOCS_DIR = Path(__file__).parent.parent / "docs"


def test_runs_job_with_options_and_saves_result(spark, tiny_dir, output_dir, capsys):
    main(
        [
            "queue_next_batch",
            "--source",
            tiny_dir,
            "--output",
            output_dir,
            "--size",
            "3",
            "--save",
        ]
    )
    assert "place" in capsys.readouterr().out
    assert (
        Lake(spark, tiny_dir, output_dir).published("reports/queue_next_batch").count()
        == 3
    )


@pytest.mark.usefixtures("spark")
def test_run_sql_can_query_layer_tables(tiny_dir, capsys):
    statement = "SELECT concat('rows=', count(*)) FROM gold_ml_price_features JOIN silver_product USING (product_id)"
    main(["run_sql", "--source", tiny_dir, "--statement", statement])
    assert (
        f"rows={run_reference_query('gold_ml_price_features', tiny_dir).num_rows}|"
        in capsys.readouterr().out
    )


def test_boolean_flags_can_be_negated():
    assert build_parser().parse_args(["price_model", "--source", "raw"]).retrain
    assert (
        not build_parser()
        .parse_args(["price_model", "--source", "raw", "--no-retrain"])
        .retrain
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["review_sentiment_pretrained"],
        ["superseded_folders"],
        ["batch_report", "--save"],
        ["no_such_job"],
    ],
)
def test_rejects_incomplete_or_unknown_commands(arguments):
    with pytest.raises(SystemExit, match="2"):
        main([*arguments, "--source", "raw"])


def test_help_shows_docstring_for_every_job(capsys):
    parser = build_parser()
    for name, job in discover_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert (
            "\n\n" in inspect.getdoc(job)
            and inspect.getdoc(job) in capsys.readouterr().out
        )


def test_docs_list_every_job_and_column():
    jobs_doc, tables_doc = (
        (DOCS_DIR / name).read_text(encoding="utf-8")
        for name in ("jobs.md", "tables.md")
    )
    assert [name for name in discover_jobs() if f"`{name}`" not in jobs_doc] == []
    assert [
        name
        for spec in LAYER_TABLES
        for name in spec.columns
        if f"`{name}`" not in tables_doc
    ] == []
