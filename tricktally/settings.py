"""Per-task workload limits. Each can be configured like any other Spark session option."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

DIRECT_FILE_SYSTEMS = "spark.tricktally.directFileSystems"


@dataclass(frozen=True)
class Setting:
    """An integer session config option with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


def get_size_in_bytes(spark: SparkSession, key: str) -> int:
    """Read a Spark size option, such as '10MB', and convert it to bytes."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def overridden(spark: SparkSession, options: Mapping[str, int]) -> Iterator[None]:
    """Temporarily override Spark config options, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_direct_file_systems(spark: SparkSession) -> list[str]:
    """Return the URI schemes that tasks open through PyArrow. Configure only those PyArrow has credentials for."""
    return [
        scheme.strip()
        for scheme in spark.conf.get(DIRECT_FILE_SYSTEMS, "file").split(",")
    ]


# Maximum rows of a window partition sorted in a single task.
STRETCH_ROWS = Setting("spark.tricktally.stretchRows", 1_000_000)
# Maximum games rated per task; each player in those games needs a few hundred bytes of memory.
ELO_BLOCK_GAMES = Setting("spark.tricktally.eloBlockGames", 500_000)
# Maximum games rated in iterative sweeps, which launch fewer jobs than a relay but process a game up to 30 times.
ELO_SWEEP_GAMES = Setting("spark.tricktally.eloSweepGames", 100_000)
# Maximum file names a process keeps in memory while listing or reading a directory.
PAGE_FILES = Setting("spark.tricktally.pageFiles", 20_000)
# Rows per key range of a stored table; a point lookup reads one range in each of the table's directories.
PART_ROWS = Setting("spark.tricktally.partRows", 2_000_000)
# Rows a task keeps in a hash table or sorts before writing; each uses up to 2 KB of memory.
TASK_ROWS = Setting("spark.tricktally.taskRows", 250_000)
# Bytes of log text parsed per ingest task; sorting the parsed rows before writing takes about 10x as much.
TASK_LOG_BYTES = Setting("spark.tricktally.taskLogBytes", 16_000_000)
# Bytes of stored rounds read per validation task; they expand about 30x in memory.
TASK_ARCHIVE_BYTES = Setting("spark.tricktally.taskArchiveBytes", 8_000_000)
