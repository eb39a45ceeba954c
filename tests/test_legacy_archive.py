"""Test lenient parsing, which keeps rounds with an invalid third give. All logs and their errors are synthetic."""

from __future__ import annotations

from functools import partial

from tests.support import plain_logs
from tests.support.made_up import make_header_lines, make_log_row, make_round_text
from tests.support.stores import write_files
from tests.support.tables import assert_same_rows, make_df, read_rows
from tricktally import cli, schemas
from tricktally.ingest import queries
from tricktally.ingest.cutting import split_logs_into_rounds
from tricktally.ingest.rounds import parse_rounds
from tricktally.plans.ingest import rebuild_legacy_archive
from tricktally.sources.legacy import ROUND_COLUMN_RENAMES, read_rounds

HANDS = "B2 / G2 / R2 / S2"
VALID_ROUND = make_round_text(HANDS, "0 B2 *, 2 R2 *")
# Seat 0 gives an ace it does not hold instead of x03, leaving it with five cards and seat 3 with three.
INVALID_THIRD_FINISHER_ROUND = make_round_text(
    HANDS, "3 S2 x13 x23, 0 B2 x03 *, 2 R2 *"
).replace("dan: x03", "dan: SA")


def parse(spark, text: str, strict: bool) -> list:
    parsed = parse_rounds(
        split_logs_into_rounds(make_df(spark, "game_logs", [make_log_row(text)])),
        strict,
    )
    return parsed.orderBy("round", "seat").collect()


def test_invalid_third_give_transfers_no_card(spark):
    assert [
        row.reason for row in parse(spark, INVALID_THIRD_FINISHER_ROUND, strict=True)
    ] == ["bad_pass"]
    assert [
        (row.deal_right, row.start_cards, row.out_pos, row.bad_give)
        for row in parse(spark, INVALID_THIRD_FINISHER_ROUND, False)
    ] == [
        ("SA", ["B2", "x03", "x10", "x20", "x30"], 2, True),
        ("x10", ["G2", "x01", "x21", "x31"], 4, True),
        ("x21", ["R2", "x02", "x12", "x32"], 3, True),
        ("x32", ["S2", "x13", "x23"], 1, True),
    ]


def test_lenient_mode_rejects_rounds_with_other_errors(spark):
    cases = [
        ("bad_pass", VALID_ROUND.replace("bob: x01", "bob: SA")),
        ("bad_pass", VALID_ROUND.replace("cat: x02", "cat: SA")),
        ("bad_pass", INVALID_THIRD_FINISHER_ROUND.replace("ann: x30", "ann: SA")),
        ("bad_play", INVALID_THIRD_FINISHER_ROUND.replace("S2 x13", "SA x13")),
        ("unfinished_round", VALID_ROUND.replace("dan: x03", "dan: SA")),
    ]
    parsed = parse(spark, "".join(text for _, text in cases), strict=False)
    assert [row.reason for row in parsed] == [reason for reason, _ in cases]


def test_hand_emptied_by_card_exchange_finishes_first(spark):
    dealt = [["a", "b", "c"], ["d", "e", "f"], ["g", "h", "i"], ["j"]]
    header = make_header_lines(
        dealt, [["a", "b", "lacking"], dealt[1], dealt[2], ["j", "e", "g"]]
    )
    text = "\n".join([*header, "(1)bob: a e i", "Ergebnis: 0 - 200"])
    assert [row.out_pos for row in parse(spark, text, strict=False)] == [3.5, 2, 3.5, 1]


def test_rebuilt_archive_matches_reference_parser(spark, input_dir):
    logs = read_rows(input_dir, "game_logs")
    rows, rejects = plain_logs.ingest(
        logs, partial(plain_logs.seat_rows, needed_gives=2)
    )
    valid_keys = {
        (row["file_path"], row["round"]) for row in plain_logs.ingest(logs)[0]
    }
    for row in rows:
        row["status"] = (
            "kept"
            if (row["file_path"], row["round"]) in valid_keys
            else "kept_bad_give"
        )
    rows += [
        {
            **dict.fromkeys(schemas.ROUNDS.names),
            "seat": -1,
            "status": r.pop("reason"),
            **r,
        }
        for r in rejects
    ]
    split_by_path = {log["file_path"]: log["split_no"] for log in logs}
    expected = [{**row, "split_no": split_by_path[row["file_path"]]} for row in rows]
    assert_same_rows(queries.rebuild_legacy_archive(spark, input_dir), expected)


def test_splits_are_legacy_datasets_overwritten_independently(spark, tmp_path, store):
    def read_game_ids(partition: str) -> set:
        return {
            row.game_id
            for row in read_rounds(
                spark, f"{tmp_path}/out/archive/{partition}"
            ).collect()
        }

    write_files(
        tmp_path / "first",
        {
            "split_1/1.txt": INVALID_THIRD_FINISHER_ROUND,
            "split_2/2.txt": VALID_ROUND,
            "split_3/3.txt": VALID_ROUND,
        },
    )
    write_files(tmp_path / "again", {"split_2/4.txt": VALID_ROUND, "split_3/3.txt": ""})
    for batch in ("first", "again"):
        rebuild_legacy_archive(spark, f"{store}/{batch}", f"{store}/out")
    assert [read_game_ids(f"split_no={split_no}") for split_no in (1, 2, 3)] == [
        {1},
        {4},
        set(),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/archive/split_no=1").columns == list(
        ROUND_COLUMN_RENAMES
    )


def test_no_strict_flag_enables_lenient_ingest(spark, tmp_path):
    path_args = (
        "--logs",
        write_files(tmp_path / "in", {"1.txt": INVALID_THIRD_FINISHER_ROUND}),
        "--output",
        str(tmp_path / "out"),
    )
    cli.main(["ingest-rounds", *path_args, "--no-strict", "--show", "0"])
    assert read_rounds(spark, str(tmp_path / "out")).count() == 4
