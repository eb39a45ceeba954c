"""Test deduplication of content-defined chunks and line pairs against a single-pass, set-based reference."""

from __future__ import annotations

from itertools import pairwise

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, prose, table, with_conflicting_columns
from tests.support.tables import assert_same_rows, read_rows
from tricktally.llm import line_dedup, queries
from tricktally.llm.line_dedup import chunk_boundaries, drop_repeated_chunks

PASSAGE = prose(30, seed=77)
REPEATED_PASSAGE_ROWS = [
    (50, f"{prose(4, 50)}\n{PASSAGE}"),
    (51, f"ü語\n{PASSAGE}\n{prose(5, 51)}\n"),
    (52, f"{prose(20, 52)}\n{prose(20, 52)}"),
    *(
        (doc_id, text)
        for text in ("one line", "\n\n\n", "\nédge\n")
        for doc_id in (54, 53, None)
    ),
    (55, EDGE_CASE_ROWS[7][1]),
]


def find_duplicate_spans(lines: list[bytes], spans, seen: set) -> list[range]:
    duplicates = []
    for start, end in spans:
        span = tuple(lines[start:end])
        if span in seen and len(span) > 1 and b"".join(span).strip():
            duplicates.append(range(start, end))
        seen.add(span)
    return duplicates


def reference_line_dedup(rows: list[tuple]) -> list[dict]:
    seen_chunks = set()
    seen_pairs = set()
    results = []
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = (text or "").encode().split(b"\n")
        chunks = find_duplicate_spans(
            lines, pairwise(chunk_boundaries(lines, window=2, radius=1)), seen_chunks
        )
        pairs = find_duplicate_spans(
            lines, ((n, n + 2) for n in range(len(lines) - 1)), seen_pairs
        )
        removed = {n for span in chunks + pairs for n in span}
        deduped_text = (
            text
            and b"\n".join(
                line for n, line in enumerate(lines) if n not in removed
            ).decode()
        )
        counts = {
            "removed_chunks": len(chunks),
            "removed_lines": len(removed),
            "chunk_lines": sum(map(len, chunks)),
        }
        counts["pair_lines"] = len(removed.difference(*chunks))
        results.append({"doc_id": doc_id, "text": deduped_text, **counts})
    return results


def test_query_matches_reference_implementation(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert_same_rows(queries.line_dedup(spark, sample_dir), reference_line_dedup(rows))


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + REPEATED_PASSAGE_ROWS, []], ids=["odd", "empty"]
)
def test_handles_edge_case_rows(spark, rows):
    assert_same_rows(
        drop_repeated_chunks(with_conflicting_columns(table(spark, rows))),
        reference_line_dedup(rows),
    )


def test_handles_large_text_with_many_duplicate_spans(spark):
    lines = [f"line {n} of a very long table of figures" for n in range(100_000)]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join(line if n % 10 else f"new {n}" for n, line in enumerate(lines))),
    ]
    assert_same_rows(
        drop_repeated_chunks(table(spark, rows)), reference_line_dedup(rows)
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_chunk_hash", lambda chunk: len(chunk) % 3)
    assert_same_rows(
        drop_repeated_chunks(table(spark, REPEATED_PASSAGE_ROWS[:-1])),
        reference_line_dedup(REPEATED_PASSAGE_ROWS[:-1]),
    )


def test_removes_duplicate_passage_at_any_offset_and_keeps_surrounding_lines(spark):
    rows = [
        (n, f"{prose(1 + n, n)}\n{PASSAGE}\n{prose(3, 100 + n)}") for n in range(12)
    ]
    deduped_by_id = {
        row.doc_id: row for row in drop_repeated_chunks(table(spark, rows)).collect()
    }
    assert deduped_by_id[0].text == rows[0][1]
    for n, text in rows[1:]:
        assert deduped_by_id[n].removed_lines == 30
        assert set(text.split("\n")) - set(deduped_by_id[n].text.split("\n")) <= set(
            PASSAGE.split("\n")
        )


def test_chunk_dedup_removes_passage_interior_and_skips_its_line_pairs(
    spark, monkeypatch
):
    def later_occurrences_spy(
        candidates, texts, original_later_occurrences=line_dedup._later_occurrences
    ):
        candidate_starts.append(
            {row.line for row in candidates.filter("key.id = 2").collect()}
        )
        return original_later_occurrences(candidates, texts)

    candidate_starts = []
    passage = prose(200, seed=79)
    monkeypatch.setattr(line_dedup, "_later_occurrences", later_occurrences_spy)
    rows = [(n, f"{prose(n, n)}\n{passage}\n{prose(3, 100 + n)}") for n in (1, 2)]
    row = drop_repeated_chunks(table(spark, rows)).filter("doc_id = 2").first()
    assert (
        row.removed_lines == 200
        and row.chunk_lines >= 188
        and row.pair_lines == 200 - row.chunk_lines
    )
    chunk_starts, pair_starts = candidate_starts
    assert len(chunk_starts) == row.removed_chunks and not chunk_starts & pair_starts
    assert len(pair_starts) == 199 - (row.chunk_lines - row.removed_chunks)


@pytest.mark.parametrize("length", range(2, 7))
def test_short_duplicate_passage_is_fully_removed_in_any_context(spark, length):
    passage = prose(length, seed=78).splitlines()
    rows = []
    expected = []
    for n in range(25):
        prefix = prose((n + 2) % 5, n).splitlines()
        suffix = prose((n // 5 + 2) % 5, 100 + n).splitlines()
        rows.append((n, "\n".join(prefix + passage + suffix)))
        expected_lines = prefix + suffix if n else prefix + passage + suffix
        expected.append(
            {
                "doc_id": n,
                "text": "\n".join(expected_lines),
                "removed_lines": length if n else 0,
            }
        )
    assert_same_rows(
        drop_repeated_chunks(table(spark, rows)).select(*expected[0]), expected
    )


def test_overlapping_or_adjacent_spans_remove_each_line_once(spark):
    cases = [
        ("a\nb\nc\nd\né", "a\nb\nc\nd\né", 0),
        ("p\nb\nc\nd\nq", "p\nq", 3),
        ("d\né\na\nb", "", 4),
        ("a\nb\n\nd\né\nr", "\nr", 4),
        ("s\nc\nt", "s\nc\nt", 0),
        ("u\nv\nw\nu\nv", "u\nv\nw", 2),
        ("x\nx\nx", "x", 2),
        ("y\n \n \nz", "y\n \n \nz", 0),
        ("z\n \n \ny", "z\n \n \ny", 0),
    ]
    docs = table(spark, [(n, text) for n, (text, _, _) in enumerate(cases)])
    expected = [
        {"doc_id": n, "text": deduped_text, "removed_lines": n_removed}
        for n, (_, deduped_text, n_removed) in enumerate(cases)
    ]
    assert_same_rows(drop_repeated_chunks(docs).select(*expected[0]), expected)


@pytest.mark.parametrize("radius, period", [(1, 1), (1, 2), (3, 1), (3, 2), (3, 3)])
def test_removes_most_repeats_from_periodic_text(spark, radius, period):
    prefix = prose(3, seed=1)
    repeated_block = prose(period, seed=2)
    suffix = prose(3, seed=3)
    text = "\n".join([prefix, *[repeated_block] * 500, suffix])
    deduped_text = (
        drop_repeated_chunks(table(spark, [(1, text)]), radius=radius).first().text
    )
    assert deduped_text.startswith(
        f"{prefix}\n{repeated_block}"
    ) and deduped_text.endswith(suffix)
    assert deduped_text.count("\n") < 25


@pytest.mark.parametrize("radius", [1, 3])
def test_chunk_boundaries_are_shift_resistant_and_respect_minimum_spacing(radius):
    lines = prose(2_000, seed=1).encode().split(b"\n")
    boundaries, shifted_boundaries = (
        chunk_boundaries(part, 2, radius) for part in (lines, lines[5:])
    )
    assert [offset for offset in boundaries if offset > 10 + radius] == [
        offset + 5 for offset in shifted_boundaries if offset > 5 + radius
    ]
    assert min(end - start for start, end in pairwise(boundaries)) > radius
    assert len(lines) / len(boundaries) == pytest.approx(2 * radius + 1, rel=0.1)
