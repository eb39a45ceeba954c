"""Content fingerprints of game results, used to detect whether a split has changed since it was rated."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from tricktally.functions.expressions import to_aliased_columns
from tricktally.games.results import HAS_BOTH_SIDES
from tricktally.schemas import INT, LONG, build_schema
from tricktally.sources.literals import create_local_dataframe

FINGERPRINT_SCHEMA = build_schema(
    {"n_rows": LONG, "checksum": DecimalType(38), "first_game": LONG, "last_game": LONG}
).toNullable()
SPLIT_FINGERPRINTS_SCHEMA = build_schema(
    {"split_no": INT, "fingerprint": FINGERPRINT_SCHEMA}
)


class Fingerprint(NamedTuple):
    """Row count, sum of row hashes and game ID range of a split's rows that have both winners and losers.

    The fingerprint is independent of row order, file layout and player order within a team.
    """

    n_rows: int
    checksum: Decimal
    first_game: int | None
    last_game: int | None

    def followed_by(self, other: Fingerprint) -> Fingerprint:
        """Combine this fingerprint with ``other``, whose games must all have higher IDs."""
        checksum = Decimal(int(self.checksum) + int(other.checksum))
        return Fingerprint(
            self.n_rows + other.n_rows, checksum, self.first_game, other.last_game
        )


def compute_fingerprints(games: DataFrame) -> DataFrame:
    """Compute the ``fingerprint`` of each ``split_no``."""
    # Include the size to delimit the two teams, since the hash is chained across array boundaries.
    row_hash = "xxhash64(game_id, draw, size(winners), sort_array(winners), sort_array(losers))"
    row_fingerprint = f"struct(1L AS n_rows, {row_hash} AS checksum, game_id AS first_game, game_id AS last_game)"
    return merge_fingerprints(
        games.select(
            "split_no",
            *to_aliased_columns(
                fingerprint=f"if({HAS_BOTH_SIDES}, {row_fingerprint}, NULL)"
            ),
        )
    )


def merge_fingerprints(partial_fingerprints: DataFrame) -> DataFrame:
    """Merge partial fingerprints into one per split without rescanning the games."""
    merge_sql = """struct(coalesce(sum(fingerprint.n_rows), 0) AS n_rows,
                      coalesce(sum(CAST(fingerprint.checksum AS decimal(38))), 0) AS checksum,
                      min(fingerprint.first_game) AS first_game,
                      max(fingerprint.last_game) AS last_game)"""
    return partial_fingerprints.groupBy("split_no").agg(
        *to_aliased_columns(fingerprint=merge_sql)
    )


def collect_fingerprints(df: DataFrame) -> dict[int, Fingerprint]:
    """Collect fingerprints to the driver in split order. All rows of a split must have the same fingerprint."""
    rows = df.select(*SPLIT_FINGERPRINTS_SCHEMA.names).distinct().collect()
    return {
        split_no: Fingerprint(*fingerprint) for split_no, fingerprint in sorted(rows)
    }


def fingerprints_to_df(
    spark: SparkSession, fingerprints: dict[int, Fingerprint]
) -> DataFrame:
    """Convert fingerprints keyed by split to a DataFrame; the inverse of ``collect_fingerprints``."""
    return create_local_dataframe(
        spark,
        (
            (split_no, fingerprint._asdict())
            for split_no, fingerprint in fingerprints.items()
        ),
        SPLIT_FINGERPRINTS_SCHEMA,
    )
