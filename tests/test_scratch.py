"""Tests for the retention and cleanup of iteration checkpoints in the shared scratch directory."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from shelflake.sources import scratch
from tests.support import collect_sorted_rows


@pytest.fixture
def session(spark, tmp_path, monkeypatch) -> SparkSession:
    monkeypatch.setattr(scratch, "_shared_root", lambda spark: str(tmp_path))
    return spark


def test_checkpoint_keeps_only_latest_state_and_preserves_other_tables(
    session, tmp_path
):
    initial_df = state_df = scratch.materialize(session.range(3))
    checkpoint = scratch.IterationCheckpoint()
    for _ in range(3):
        state_df = checkpoint.replace(state_df.selectExpr("id + 1 AS id"))
    assert len(list(tmp_path.iterdir())) == 2
    assert (collect_sorted_rows(initial_df), collect_sorted_rows(state_df)) == (
        [(0,), (1,), (2,)],
        [(3,), (4,), (5,)],
    )


def test_failed_iteration_preserves_previous_checkpoint(session):
    checkpoint = scratch.IterationCheckpoint()
    state_df = checkpoint.replace(session.range(1))
    with pytest.raises(PySparkException, match="broken pass"):
        checkpoint.replace(state_df.selectExpr("id + raise_error('broken pass') AS id"))
    assert collect_sorted_rows(state_df) == [(0,)]
