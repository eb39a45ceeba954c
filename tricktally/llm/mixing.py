"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated, repeated if needed and split into blocks with a fixed word count.
The mix is a sequence of slots, one per block. Slot i maps to the golden-ratio point i / phi mod 1 and is assigned to
the source whose cumulative weight interval contains that point. A source's k-th slot holds its k-th block. Any
contiguous range of slots therefore contains every source in approximately its target proportion.

Points are rounded to a lattice with one point per slot, so each source gets its exact block count over the whole mix.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.llm.documents import document_key, join_documents
from tricktally.operators.lookup import lookup
from tricktally.operators.parallelism import shuffle_partitions
from tricktally.operators.sequences import Sequences
from tricktally.sources.scratch import checkpoint, checkpoint_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Split each source's running sums into this many ranges per partition, so that large sources do not cause skew.
_RANGES_PER_PARTITION = 4


@dataclass(frozen=True)
class Mix:
    """A plan for mixing sources.

    ``placed`` has one row per input ``row``, with its ``key``, ``source``, ``size``, ``source_size`` and ``target``.
    Each ``schedule`` row assigns ``words`` words of ``doc_id``, starting at ``first_word``, to a ``position`` in a
    ``slot`` for one ``epoch`` of its source. ``slots`` is the total number of slots.
    """

    placed: DataFrame
    schedule: DataFrame
    slots: int

    def usage(self) -> DataFrame:
        """Return each input row with its words ``taken``, including repeats, and ``first_slot`` (null if unused)."""
        usage_df = self.schedule.groupBy("row").agg(
            *to_aliased_columns(taken="sum(words)", first_slot="min(slot)")
        )
        columns = [
            "key.id AS doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        ]
        return self.placed.join(usage_df, "row", "left").selectExpr(
            *columns, "source", "first_slot", "key"
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` with their original columns, once per occurrence in the mix.

        Rows are ordered by their start in the schedule, so sorting output files by name preserves that order.
        A document truncated by its source's target is included that last time if at least half of it is scheduled.
        """
        aggregations = to_aliased_columns(
            at="min(struct(slot, position))", words="sum(words)"
        )
        occurrences = self.schedule.groupBy("row", "epoch").agg(*aggregations)
        selected = (
            occurrences.join(self.placed, "row")
            .filter("2 * words >= size")
            .select("key", "at")
        )
        # Slots have equal word counts, so equal slot ranges give balanced partitions without a sampling pass.
        num_partitions = shuffle_partitions(docs.sparkSession)
        partition_id = F.expr(
            f"int(at.slot * {num_partitions} div {max(self.slots, 1)})"
        )
        joined = join_documents(selected, docs, document_key("source"))
        return (
            joined.repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("at")
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2_048,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``share`` times the total word count of ``docs``, with sources in proportion to ``weights``.

    ``weights`` has ``source`` and ``weight`` columns, and the maximum weight per source is used. Null is treated as a
    regular source, and sources without a positive weight are excluded. Targets are capped at ``max_epochs`` times the
    source size, and the excess is redistributed to the other sources by weight. Each source contributes its target
    rounded to a whole word, so its last block may be partial. The result is deterministic for a given ``seed``.

    Null texts and texts without words are never scheduled. Duplicate rows count separately, long texts are counted in
    full, other columns are ignored, and empty input gives an empty mix.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = checkpoint(
        docs.select(
            *to_aliased_columns(
                key=document_key("source"), source="source", size=word_count
            )
        )
    )
    num_ranges = _RANGES_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    targets = _compute_source_targets(doc_sizes, weights, share, max_epochs)
    quotas = with_columns(
        targets,
        quota="bigint(round(target))",
        blocks=f"ceil(round(target) / {block_words})",
    )
    # Cumulative weights in whole blocks: each source gets ``blocks`` lattice points starting at ``first_point``.
    sources, metrics = checkpoint_with_metrics(
        _shuffle_with_offsets(
            quotas, [], "source_key", num_ranges, seed, first_point="blocks"
        ),
        slots="coalesce(sum(blocks), 0)",
        sources="count(*)",
    )
    doc_offsets = with_columns(
        _shuffle_with_offsets(
            doc_sizes, ["source"], "key", num_ranges, seed, offset="size"
        ),
        source_key="struct(source)",
    )
    placed = checkpoint(
        with_columns(
            lookup(doc_offsets, sources, "source_key"),
            row="monotonically_increasing_id()",
        )
    )

    ranked_slots = _rank_slots(
        sources, metrics["slots"], num_ranges, cells=max(metrics["sources"], num_ranges)
    )
    schedule = _split_into_blocks(placed, block_words).join(
        ranked_slots, ["first_point", "block"]
    )
    columns = [
        "slot",
        "position",
        "source",
        "doc_id",
        "first_word",
        "words",
        "epoch",
        "row",
    ]
    return Mix(placed, schedule.select(*columns), metrics["slots"])


def cyclic_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Assign repeating weights 1, 2, ... ``cycle`` to the sources, sorted by code point with nulls last."""
    sources = with_columns(
        docs.select("source").distinct(), name="struct(isnull(source), source)"
    )
    partitioned = checkpoint(
        with_columns(sources.repartitionByRange("name"), stretch="spark_partition_id()")
    )
    ranked = Sequences([], ["name"], F.col("stretch")).scan(
        partitioned, sums={"earlier": "1L"}
    )
    return ranked.selectExpr("source", f"earlier % {cycle} + 1 AS weight")


def golden_stride(slots: int) -> int:
    """Return the stride near ``slots / phi`` that visits every lattice point with the lowest discrepancy bound.

    The discrepancy is bounded by the sum of the continued fraction terms of ``slots / stride``.
    """

    def discrepancy_bound(stride: int) -> float:
        total, dividend = 0, slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total if dividend == 1 else math.inf

    ideal = round(slots * (math.sqrt(5) - 1) / 2)
    return min(
        range(max(ideal - 50, 1), ideal + 51),
        key=lambda stride: (discrepancy_bound(stride), abs(stride - ideal)),
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` as its weight times a common scale factor, capped at its epoch limit.

    Sources reach their caps in order of cap divided by weight. Assuming that only the sources before a given one are
    capped gives a lower bound on the scale factor. One of these assumptions holds, so the factor is the largest bound.
    """
    sizes_and_weights = doc_sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sources = sizes_and_weights.groupBy("source").agg(
        *to_aliased_columns(
            source_size="sum(size)", weight="double(greatest(max(weight), 0))"
        )
    )
    sources, totals = checkpoint_with_metrics(
        with_columns(
            sources.filter("source_size IS NOT NULL"),
            most=f"{max_epochs} * source_size",
        ),
        words="coalesce(sum(source_size), 0)",
        weight="coalesce(sum(weight), 0)",
    )
    tiers = sources.filter("weight > 0").groupBy(
        *to_aliased_columns(full_at="most / weight")
    )
    tiers = tiers.agg(*to_aliased_columns(most="sum(most)", weight="sum(weight)"))
    sequences = Sequences([], ["full_at"], F.expr("floor(16 * log1p(full_at))"))
    tiers = sequences.scan(tiers, sums={"full_words": "most", "full_weight": "weight"})
    lower_bound = F.try_divide(
        share * totals["words"] - F.col("full_words"),
        totals["weight"] - F.col("full_weight"),
    )
    scale_factor = tiers.agg(F.max(lower_bound)).first()[0] or 0.0
    target_expr = f"least(double(most), weight * {scale_factor!r}D)"
    return sources.select(
        *to_aliased_columns(
            source_key="struct(source)", source_size="source_size", target=target_expr
        )
    )


def _rank_slots(
    sources: DataFrame, slots: int, num_ranges: int, cells: int
) -> DataFrame:
    """Return each ``slot`` with its source's ``first_point`` and its rank within that source as ``block``."""
    # Bin the range join into equal-width cells to make it an equi-join. A source overlaps two cells on average.
    cell_width = slots // cells + 1
    cells_expr = f"explode(sequence(first_point div {cell_width}, (first_point + blocks - 1) div {cell_width})) AS cell"
    source_cells = sources.filter("blocks > 0").selectExpr(
        "first_point", "blocks", cells_expr
    )
    point_expr = (
        f"bigint(CAST(id AS decimal(19)) * {golden_stride(slots)} % {max(slots, 1)})"
    )
    points = sources.sparkSession.range(slots).selectExpr(
        "id AS slot", f"{point_expr} AS point"
    )
    candidates = with_columns(points, cell=f"point div {cell_width}").join(
        source_cells, "cell"
    )
    matched = candidates.filter("point >= first_point AND point < first_point + blocks")
    sequences = Sequences(
        ["first_point"], ["slot"], F.expr(f"slot div {slots // num_ranges + 1}")
    )
    return sequences.scan(matched.select("slot", "first_point"), sums={"block": "1L"})


def _shuffle_with_offsets(
    df: DataFrame, by: list[str], key: str, num_ranges: int, seed: int, **offsets: str
) -> DataFrame:
    """Order each group's rows by a seeded hash of ``key`` and add ``offsets`` as exclusive prefix sums."""
    hashed = with_columns(df, draw=f"shiftrightunsigned(xxhash64({seed}, {key}), 1)")
    sequences = Sequences(
        by, ["draw", key], F.expr(f"draw div {(1 << 63) // num_ranges}")
    )
    return sequences.scan(hashed, sums=offsets).drop("draw")


def _split_into_blocks(placed: DataFrame, block_words: int) -> DataFrame:
    """Split documents at block boundaries into one row per document, epoch and ``block``, up to the source's quota."""
    within_quota = placed.filter("size > 0 AND offset < quota")
    occurrences = with_columns(
        within_quota, start="explode(sequence(offset, quota - 1, source_size))"
    )
    occurrences = with_columns(occurrences, stop="least(start + size, quota)")
    segments = with_columns(
        occurrences,
        block=f"explode(sequence(start div {block_words}, (stop - 1) div {block_words}))",
    )
    segments = with_columns(segments, begin=f"greatest(start, block * {block_words})")
    return with_columns(
        segments,
        doc_id="key.id",
        position=f"begin % {block_words}",
        first_word="begin - start",
        epoch="start div source_size",
        words=f"least(stop, (block + 1) * {block_words}) - begin",
    )
