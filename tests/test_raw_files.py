"""Test listing, reading and packing raw logs on any file system. All logs and corrupt files are synthetic."""

from __future__ import annotations

import gzip
import os
import tracemalloc
from datetime import datetime
from random import Random

import pytest

from tests.support import plain_logs
from tests.support.made_up import make_round_text
from tests.support.stores import write_files
from tests.support.tables import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    settings,
)
from tricktally.plans import ingest
from tricktally.settings import PAGE_FILES
from tricktally.sources.bundles import read_bundles
from tricktally.sources.listing import (
    list_names,
    list_tree,
    list_mounted_pages,
    with_details,
)
from tricktally.sources.stored import StoredTable
from tricktally.sources.trees import batch_by_bytes
from tricktally.streaming import feeds, inbox
from tricktally.streaming.feeds import Pace
from tricktally.streaming.logs import keep_rounds, keep_turns

VALID_ROUND = make_round_text("B2 / G2 / R2 / S2", "0 B2 *, 2 R2 *")
SEPARATOR = "--END GAME--\n"


class Stopped(Exception):
    """Raised to simulate a job crash or interruption."""


def stop(*_):
    raise Stopped


def test_listing_task_memory_does_not_grow_with_file_count(tmp_path):
    def measure_peak_bytes(n_files: int) -> int:
        (directory := tmp_path / str(n_files)).mkdir()
        for i in range(n_files):
            (directory / f"{i}.txt").touch()
        tracemalloc.start()
        try:
            assert (
                sum(map(len, list_mounted_pages([f"file:{directory}"], page_files=200)))
                == n_files
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    _, small_dir_peak, large_dir_peak = map(measure_peak_bytes, (1, 1_000, 20_000))
    assert large_dir_peak < 1.2 * small_dir_peak


def test_paginated_listing_returns_all_files_in_flat_directory(spark, tmp_path, store):
    write_files(tmp_path / "in", {f"{i}.txt": "x" * i for i in range(25)})
    with settings(spark, {PAGE_FILES.key: "10"}):
        listing = list_tree(spark, f"{store}/in").collect()
    sizes_and_names = sorted(
        (row.size, row.file_path.rpartition("/")[2]) for row in listing
    )
    assert sizes_and_names == [(i, f"{i}.txt") for i in range(25)]
    (tmp_path / "bare").mkdir()
    assert list_tree(spark, f"{store}/bare").isEmpty()


def test_flat_directory_metadata_is_fetched_by_multiple_tasks(spark, tmp_path):
    directory = write_files(tmp_path, {f"{i}.txt": "x" * i for i in range(40)})
    (tmp_path / "nowhere.txt").symlink_to(tmp_path / "absent")
    os.mkfifo(tmp_path / "pipe")
    assert list_names(spark, directory).filter("modified_at IS NULL").count() == 41
    with settings(spark, {PAGE_FILES.key: "10"}):
        listing = (
            list_tree(spark, directory)
            .selectExpr("size", "spark_partition_id() AS task")
            .collect()
        )
    assert sorted(row.size for row in listing) == [0, *range(40)]
    assert len({row.task for row in listing}) >= 3


def test_rescan_fetches_metadata_only_for_new_files(spark, tmp_path, monkeypatch):
    def with_details_spy(files_df):
        fetch_counts.append(files_df.count())
        return with_details(files_df)

    fetch_counts = []
    file_inbox = inbox.Inbox(spark, str(tmp_path / "inbox"))
    monkeypatch.setattr(inbox, "with_details", with_details_spy)
    for file_ids in (range(9), range(0), range(9, 11)):
        assert file_inbox.admit(
            write_files(tmp_path / "in", {f"{n}.txt": "größe" for n in file_ids})
        ) == len(file_ids)
    assert fetch_counts == [9, 2]


def test_files_are_batched_by_byte_size():
    large_files, small_files = (
        [("name", None, bytes(size), None)] * 100 for size in (1 << 20, 100)
    )
    assert max(map(len, batch_by_bytes(large_files))) <= 8
    assert [len(batch) for batch in batch_by_bytes(small_files)] == [100]


def test_packing_preserves_all_files_and_contents(spark, tmp_path, store):
    texts = {
        "split_1/1.txt": "\ufeff a\0b\r\n\te\u0301 \n\n",
        "split_1/2.txt": "",
        "split_1/same.txt": "x",
        "split_1/a b+%20[1]{2},*?#.txt": "x",
        "split_2/_3.txt": "hidden",
        "split_2/.txt": "hidden too",
        "split_2/deep/4.txt.gz": "only named as if it were compressed",
        "split_2/5.txt.gz": "compressed",
    }
    file_contents = {
        **texts,
        "split_2/5.txt.gz": gzip.compress(b"compressed"),
        "split_1/_SUCCESS": "",
    }
    write_files(tmp_path / "in", file_contents)
    for name in texts:
        os.utime(tmp_path / "in" / name, (0, 86_400.5))
    with settings(spark, {PAGE_FILES.key: "5"}):
        packed = ingest.pack_logs(spark, f"{store}/in", f"{store}/out")
    modified_at = datetime(1970, 1, 2, 0, 0, 0, 500_000)
    assert sorted(packed.collect()) == sorted(
        (name, int(name[6]), modified_at, text) for name, text in texts.items()
    )
    assert len(packed.inputFiles()) == 2


def test_packing_reports_bad_files_until_their_split_is_fixed(
    spark, tmp_path, store, caplog
):
    def read_faults() -> list:
        report = spark.read.parquet(str(tmp_path / "out" / "_faults"))
        return sorted(
            (row.file_path.rpartition("/")[2], row.fault, row.content)
            for row in report.collect()
        )

    write_files(
        tmp_path / "in",
        {
            "split_1/1.txt": b"caf\xe9",
            "split_1/2.txt": "gone",
            "split_2/3.txt": b"\xff",
        },
    )
    ingest.list_logs(spark, f"{store}/in", f"{store}/manifest")
    (tmp_path / "in" / "split_1" / "2.txt").unlink()
    packed = ingest.pack_logs(spark, f"{store}/manifest", f"{store}/out")
    assert sorted(row.log_text for row in packed.collect()) == ["caf\ufffd", "\ufffd"]
    assert read_faults() == [
        ("1.txt", "not_utf8", b"caf\xe9"),
        ("2.txt", "missing", None),
        ("3.txt", "not_utf8", b"\xff"),
    ]
    assert "3 files are unreadable or not UTF-8" in caplog.text

    write_files(tmp_path / "again", {"split_1/1.txt": "café"})
    packed = ingest.pack_logs(spark, f"{store}/again", f"{store}/out")
    assert sorted(row.log_text for row in packed.collect()) == ["café", "\ufffd"]
    assert read_faults() == [("3.txt", "not_utf8", b"\xff")]


def test_ingest_reads_from_manifest_and_quarantines_missing_files(spark, tmp_path):
    manifest = str(tmp_path / "manifest")
    ingest.list_logs(
        spark,
        write_files(
            tmp_path / "in",
            {"split_4/1.txt": VALID_ROUND, "split_4/2.txt": VALID_ROUND},
        ),
        manifest,
    )
    (tmp_path / "in" / "split_4" / "2.txt").rename(
        tmp_path / "in" / "split_4" / "3.txt"
    )
    for job, game_id in ((ingest.ingest_rounds, 1), (ingest.ingest_bundles, "1.txt_0")):
        result = job(spark, manifest, str(tmp_path / job.__name__))
        assert [row.game_id for row in result.rows.collect()] == [game_id] * 4
        assert [(row["round"], row.reason) for row in result.quarantine.collect()] == [
            (-1, "unreadable_file")
        ]


def test_parallel_read_of_large_bundle_preserves_game_ids(spark, tmp_path, store):
    rng = Random(3)
    suffixes = rng.choices(["", "", "-", "--END"], k=90)
    games = [
        VALID_ROUND.replace("70 -", f"{n} -") * rng.randrange(3) + suffix
        for n, suffix in enumerate(suffixes)
    ]
    # Some separators contain a NUL byte, and the last game is truncated.
    text = (
        "".join(
            game + rng.choice([SEPARATOR] * 4 + ["--END\0 GAME--\n"]) for game in games
        )
        + VALID_ROUND
        + VALID_ROUND[:99]
    )
    texts = {"large [1].txt": text, "small.txt": SEPARATOR + VALID_ROUND}
    write_files(tmp_path / "in", texts)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        chunks = read_bundles(spark, f"{store}/in").filter(
            "contains(file_path, 'large')"
        )
        assert chunks.selectExpr("spark_partition_id()").distinct().count() > 5
        assert "hashpartitioning" not in get_physical_plan(chunks)
        result = ingest.ingest_bundles(spark, f"{store}/in", str(tmp_path / "out"))
    rows, rejects = plain_logs.ingest_bundles(
        [{"file_path": name, "log_text": text} for name, text in texts.items()]
    )
    file_name_expr = "substring_index(file_path, '/', -1) AS file_path"
    assert_same_rows(
        result.rows.selectExpr(file_name_expr, "* EXCEPT (file_path)"), rows
    )
    assert_same_rows(
        result.quarantine.selectExpr(file_name_expr, "round", "reason"), rejects
    )


def test_block_boundary_can_fall_anywhere_in_separator(spark, tmp_path):
    # Games are 20 bytes including the separator and blocks are 41, so blocks start at every offset within a game.
    games = [f"{i:05d}{('ok', '--', 'x-')[i % 3]}" for i in range(123)] + [
        "",
        "",
        "last",
    ]
    directory = write_files(tmp_path, {"bundle.txt": SEPARATOR.join(games)})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "41"}):
        chunks = read_bundles(spark, directory).collect()
    actual = [
        game
        for chunk in chunks
        for game in enumerate(chunk.log_text.split(SEPARATOR), start=chunk.first_place)
    ]
    assert sorted(actual) == list(enumerate(games))


def test_stream_quarantines_empty_file_exactly_once_across_restarts(
    spark, tmp_path, store, monkeypatch
):
    def run_stream():
        return keep_rounds(
            spark,
            f"{store}/in",
            str(tmp_path / "out"),
            raw_files=True,
            pace=Pace(files_per_batch=2),
        )

    write_files(
        tmp_path / "in",
        {
            "split_1/1.txt": "",
            "split_1/2.txt": VALID_ROUND,
            "split_1/3.txt": VALID_ROUND,
        },
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(StoredTable, "write", stop)
        run_stream()
    run_stream()
    # Simulate a crash between writing and committing the last batch. Meanwhile, new files arrive and one is archived.
    commits_dir = tmp_path / "out" / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for commit_file in commits_dir.glob(f"*{last_batch_id}*"):
        commit_file.unlink()
    (tmp_path / "in" / "split_1" / "3.txt").unlink()
    write_files(
        tmp_path / "in", {"split_2/4.txt": "", "split_2/.5.txt": VALID_ROUND[:99]}
    )
    result = run_stream()
    assert last_batch_id > 0
    assert sorted(row.game_id for row in result.rows.collect()) == [2] * 4 + [3] * 4
    quarantined = sorted(
        result.quarantine.select("split_no", "game_id", "reason").collect()
    )
    assert quarantined == [(1, 1, "incomplete_file"), (2, 4, "incomplete_file")]


def test_stream_with_trigger_interval_polls_for_raw_files(spark, tmp_path, monkeypatch):
    class FakeClock:
        """Fake clock that adds a new file on the first sleep, adds none on the second, and raises on the third."""

        waits = []

        def sleep(self, seconds: float) -> None:
            self.waits.append(seconds)
            write_files(tmp_path / "in", {"2.txt": ""})
            if len(self.waits) == 3:
                raise Stopped

    directory = write_files(tmp_path / "in", {"1.txt": VALID_ROUND})
    monkeypatch.setattr(feeds, "time", FakeClock())
    with pytest.raises(Stopped):
        keep_turns(
            spark,
            directory,
            str(tmp_path / "out"),
            raw_files=True,
            pace=Pace(interval="10 minutes"),
        )
    turns, quarantine = (
        StoredTable.find(spark, f"{tmp_path}/out/{name}").read()
        for name in ("turns", "quarantine")
    )
    assert FakeClock.waits == [600] * 3
    assert (turns.count(), collect_dicts(quarantine.select("reason"))) == (
        2,
        [{"reason": "incomplete_file"}],
    )
