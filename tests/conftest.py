from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support import odd_tables
from tests.support.stores import behind_hadoop
from tests.support.tables import settings, write_tables
from tricktally import schemas
from tricktally.rating.block import BlockState
from tricktally.session import build_session
from tricktally.settings import ELO_BLOCK_GAMES, ELO_SWEEP_GAMES, STRETCH_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tricktally-tests",
        {
            # Retry failed tasks once to mimic cluster behaviour.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Directory of realistic tables with a few thousand games."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small synthetic tables covering the edge cases the schemas allow."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in schemas.TABLES}
    )


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths on small tables: salted joins, chunked windows and more Elo blocks."""
    limits = {STRETCH_ROWS.key: "4", ELO_BLOCK_GAMES.key: "60"}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **limits}):
        yield


@pytest.fixture
def relayed_in_batches(spark, monkeypatch):
    """Force the relay rating path on small inputs, and fail any task holding more than one Arrow batch of games."""
    batch_rows = 16

    def play_with_size_check(block, original_play=BlockState._play):
        if len(block.games) > batch_rows:
            raise MemoryError(f"{len(block.games)} games at once")
        return original_play(block)

    monkeypatch.setattr(BlockState, "_play", play_with_size_check)
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
            ELO_SWEEP_GAMES.key: "0",
        },
    ):
        yield


@pytest.fixture(params=["sample", "odd", "empty"])
def input_dir(request) -> str:
    """Parametrize over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sample", "odd", "odd_as_if_large", "empty"])
def data_dir(request) -> str:
    """Parametrize over all datasets, plus the edge-case dataset on the large-data code paths."""
    if request.param.endswith("as_if_large"):
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param.partition("_")[0] + "_dir")


@pytest.fixture(params=["mounted", "hadoop_only"])
def store(request, spark, tmp_path):
    """Provide ``tmp_path`` as a local path, then as a URI that only the session's Hadoop client can open."""
    with behind_hadoop(spark, tmp_path) as uri:
        yield str(tmp_path) if request.param == "mounted" else uri
