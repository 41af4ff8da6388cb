"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py DATA OUTPUT``.

Each stage processes the full output of the previous stage and writes its result to Parquet, so a
lost executor or an interrupted run recomputes at most one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.corpus import read_table
from shoptrail.llm.jaccard_join import JaccardJoin
from shoptrail.llm.packing import assemble_sequences
from shoptrail.llm.queries import packed_tokens, train_toxicity_model
from shoptrail.llm.suffix_dedup import remove_repeated_passages
from shoptrail.sources.folders import is_complete, new_work_folder, table_writer


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``."""
    return train_toxicity_model(docs, sf_dir).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return JaccardJoin().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove any remaining duplicate passages of more than 50 words or at least 400 bytes."""
    return remove_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in the 4,096-token sequences."""
    return packed_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to a subfolder of ``output``, which defaults to a new folder in shared storage.
    The packed chunks are then assembled into one row per training sequence in the ``sequences`` subfolder.
    Tables that are already complete are not recomputed.
    """
    output = output or new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_folder = f"{output}/{name}"
        if not is_complete(spark, stage_folder):
            table_writer(stage(spark, docs, sf_dir), stage_folder).save()
        docs = spark.read.parquet(stage_folder)
    sequences_folder = f"{output}/sequences"
    if not is_complete(spark, sequences_folder):
        table_writer(assemble_sequences(docs), sequences_folder).save()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument(
        "output",
        help="folder for the stages' tables; give it again to finish a stopped run",
    )
    args = parser.parse_args()
    run_pipeline(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        args.data,
        args.output,
    )


if __name__ == "__main__":
    main()
