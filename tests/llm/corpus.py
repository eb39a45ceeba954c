"""Small test corpora. All texts, including the toxic examples, are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tricktally.sources.literals import create_local_dataframe

_SYLLABLES = "ka lo mi nu pe ra si to vu we an or".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row copies chunks size block hash digest score toxic rule words n_pieces _".split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(lines: int, seed: int) -> str:
    return "\n".join(
        " ".join(words(12, seed * 100_003 + line)).capitalize() + "."
        for line in range(lines)
    )


def table(
    spark, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "x",
    "1 2 3",
    "größe ▁ 語 🙂\x00\r\n",
    "a" * 3_000,
    prose(7_000, seed=1),
]
# The edge-case texts, plus a duplicate row, an id shared by two texts, and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, prose(3, seed=2))] * 2,
    (21, prose(3, seed=3)),
    (21, prose(3, seed=4)),
    (None, prose(3, seed=5)),
    (None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, one whose name needs quoting, and a non-comparable map column."""
    extra_columns = {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    return df.withColumns({**extra_columns, "tags": F.create_map(F.lit("a"), F.lit(1))})


def make_edge_case_documents(spark) -> DataFrame:
    return with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
