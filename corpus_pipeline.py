"""Build training tokens from raw documents: filter toxicity, deduplicate, mix sources, and tokenize.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage except the last
returns input rows unmodified, including any extra columns. Texts are never truncated. Null texts are treated as empty
strings, null ids and sources are treated as regular values, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tricktally.llm.documents import with_positions
from tricktally.llm.exact_dedup import drop_copies
from tricktally.llm.jaccard_join import drop_near_copies
from tricktally.llm.mixing import cyclic_weights, mix_sources
from tricktally.llm.pieces import PieceModel
from tricktally.llm.queries import read_table
from tricktally.llm.toxicity import fit_chain_from_verdicts
from tricktally.session import build_session
from tricktally.sources.scratch import new_scratch_path, spill_files
from tricktally.sources.tables import save


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labels in ``sf_dir``. Does not deduplicate."""
    chain = fit_chain_from_verdicts(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    # Release the training sample's memory, which Arrow would otherwise retain through all later stages.
    pa.default_memory_pool().release_unused()
    return chain.drop_toxic(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so that per-source word counts follow the weights 1, 2, 3, 1, ...

    Texts with no words are dropped. Rows are interleaved so that any contiguous range approximates those proportions.
    """
    return mix_sources(docs, cyclic_weights(docs)).whole_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``piece_ids``, ``n_pieces`` and ``lossless``, and add a ``position`` column.

    Sorting by position restores the mix order. The position also seeds subword sampling, so each repeat of a document
    is tokenized independently. Null texts get null ``piece_ids``. Existing columns with these names are overwritten.
    """
    return (
        PieceModel.load()
        .encode(with_positions(docs), key=["doc_id", "position"])
        .drop("text")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("jaccard_join", without_near_copies),
    ("source_mix", mixed),
    ("sentencepiece", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing intermediate Parquet to the shared scratch directory.

    Only the final stage's input is retained, because the returned DataFrame reads from it.
    """
    docs = read_table(spark, sf_dir, "documents")
    *initial_stages, penultimate_stage, final_stage = (stage for _, stage in STAGES)
    with spill_files(spark, "stages") as spill:
        for stage in initial_stages:
            docs = spill(stage(spark, docs, sf_dir))
        docs = save(
            penultimate_stage(spark, docs, sf_dir), new_scratch_path(spark, "corpus")
        )
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
