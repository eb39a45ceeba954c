"""Combine the three standard reports on a round archive into one table and format it as text."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tricktally.functions.expressions import with_columns
from tricktally.reports.hand_quality import STRATA, report_rates

RATES, TOP_CARDS, GIVEN_RANKS = REPORTS = (
    "full_report",
    "top_cards_report",
    "pass_rank_freq",
)

_COLUMNS = ("report", "stratum", "section", "item", "place", "total", "matched", "rate")
_CARD_SECTIONS = ("grand", "small", "all", "left", "middle", "right")


def build_report_lines(
    rates: DataFrame, top_cards: DataFrame, given_ranks: DataFrame
) -> DataFrame:
    """Union the three reports. In each row, ``matched`` of ``total`` hands (``rate`` percent) had the ``item``."""
    rates = with_columns(rates, report=F.lit(RATES), item="hand_test")
    top_cards = with_columns(
        top_cards,
        report=F.lit(TOP_CARDS),
        stratum="'all'",
        section="report",
        item="card",
        matched="occurrences",
    )
    direction_window = Window.partitionBy("direction")
    given_ranks = with_columns(
        given_ranks,
        report=F.lit(GIVEN_RANKS),
        stratum="'all'",
        section="direction",
        item="rank_label",
        place=F.row_number().over(direction_window.orderBy("rank_label")),
        total=F.sum("occurrences").over(direction_window),
        matched="occurrences",
        rate="100 * proportion",
    )
    lines = rates.unionByName(top_cards, allowMissingColumns=True).unionByName(
        given_ranks, allowMissingColumns=True
    )
    return lines.select(*_COLUMNS)


def format_report(lines: DataFrame) -> str:
    """Collect the ``build_report_lines`` output (under 200 rows) and format it, sorted and rounded, under headings."""
    rate_labels = [tuple(rate.labels.values()) for rate in report_rates()]

    def sort_key(line: Row) -> tuple:
        position = (
            rate_labels.index((line.section, line.item))
            if line.report == RATES
            else _CARD_SECTIONS.index(line.section)
        )
        return (
            REPORTS.index(line.report),
            STRATA.index(line.stratum),
            position,
            line.place,
        )

    sections = groupby(
        sorted(lines.collect(), key=sort_key), key=lambda line: ", ".join(line[:3])
    )
    return "\n\n".join(
        "\n".join([heading, *map(_format_line, section)])
        for heading, section in sections
    )


def _format_line(line: Row) -> str:
    if line.report == RATES:
        rate = "-" if line.rate is None else f"{line.rate:.1f}%"
        return f"  {line.item:<16}{rate:>7}  ({line.matched} of {line.total})"
    count_text = f"  {line.place:>2}. {line.item:<8}{line.matched:>11}"
    return (
        count_text
        if line.report == TOP_CARDS
        else f"{count_text}  {line.matched / line.total:#.3g}"
    )
