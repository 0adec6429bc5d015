"""Clean, deduplicate, decontaminate and tokenize a corpus of raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last returns the
retained documents with their input columns.

The first stage drops null, empty and very short texts, and the third drops duplicate rows. Rows
with a null id or source get no special handling. If all documents are dropped, the result is empty.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from scorewright import Run, launch
from scorewright.llm import bpe, decontamination, jaccard_join, quality
from scorewright.llm.queries import load_bpe_vocabulary, train_toxicity_model
from scorewright.sources.catalog import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop short, repetitive and heavily stripped documents."""
    cleaned = quality.clean_documents(docs)
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it flags."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that quote or paraphrase a benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, BPE token ``ids`` and token count ``n_tokens``."""
    ids = bpe.build_encoder(docs, load_bpe_vocabulary()).encode("text")
    encoded = docs.select("doc_id", ids.alias("ids"))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materializing each result under its stage name."""
    run = Run(spark, "corpus_pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = run.save(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    launch.add_output_option(parser)
    args = parser.parse_args()
    with launch.application("corpus_pipeline") as spark:
        encoded = run_pipeline(spark, args.data, args.output)
        encoded.selectExpr(
            "count(*) as n_documents", "sum(n_tokens) as n_tokens"
        ).show()


if __name__ == "__main__":
    main()
