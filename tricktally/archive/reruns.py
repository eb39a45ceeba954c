"""Games reparsed after the archive was built. Each run contains complete games, and a higher run number is newer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.operators.lookup import lookup_computed
from tricktally.operators.parallelism import distinct_wide
from tricktally.schemas import SEAT_KEY


def get_latest_runs(reruns: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Return the distinct rows of each game's latest run, skipping games with an equal or newer run in ``stored``."""
    latest_runs = reruns.groupBy("game_id").agg(F.max("run_no").alias("run_no"))
    if stored is not None:
        stored_runs = stored.groupBy("game_id").agg(F.max("run_no").alias("stored_run"))
        latest_runs = latest_runs.join(stored_runs, "game_id", "left").filter(
            "stored_run IS NULL OR stored_run < run_no"
        )
    run_key = ["game_id", "run_no"]
    latest_rows = lookup_computed(
        reruns, latest_runs.select(*run_key), run_key, "left_semi"
    )
    return distinct_wide(latest_rows.select(*reruns.columns), *SEAT_KEY)
