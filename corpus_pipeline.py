"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's full output, and the data directory. Every stage except the
last preserves its input columns. See the individual operators for null and duplicate handling.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quotebars.llm.mixing import plan_mix
from quotebars.llm.packing import pack_documents
from quotebars.llm.quality import clean_documents
from quotebars.llm.queries import (
    PACKING_CONFIG,
    cyclic_weights,
    tokenizer_path,
    toxicity_model,
    with_checksums,
)
from quotebars.llm.simhash import drop_simhash_duplicates
from quotebars.llm.tables import materialize, read_corpus_table
from quotebars.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that are null, short, repetitive or mostly boilerplate."""
    return clean_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.3, using a classifier trained on the labelled data in `sf_dir`."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents connected by a SimHash Hamming distance <= 2 and keep one row per cluster, by lowest id."""
    return drop_simhash_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to weights 1, 2, 3, 1, ... and shuffle. A document may appear up to 3 times with the same id."""
    return plan_mix(docs, cyclic_weights).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, in their shuffled order and return the segments with their token ids."""
    return with_checksums(
        pack_documents(docs, tokenizer_path(), PACKING_CONFIG, order_by=None)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
