"""Corpus pipeline that turns raw documents into token IDs: four filters, then SentencePiece encoding.

Each stage takes the SparkSession, the previous stage's output, and the input table directory, which also holds the
training data for the two classifiers. Filters drop rows without modifying columns, and empty input produces empty
output. Very long texts are processed in full, in chunks of bounded size.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starblend.llm import decontamination, language, pieces, simhash, toxicity
from starblend.llm.queries import (
    PIECE_MODEL,
    language_model,
    read_table,
    resolve_tokenizer_path,
    toxicity_model,
)
from starblend.operators.joins import repartition_if_small
from starblend.session import build_session
from starblend.sources.scratch import IterationCheckpoint


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score >= 0.5. Keep null and empty texts, and all rows if no training label is toxic."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_unidentified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, match no trained language, or have an ambiguous language.

    A row's own `lang` is not used to filter it and may be null. If the model has no languages, all rows are kept.
    """
    model = language_model(spark, sf_dir)
    return language.keep_languages(docs, model) if model.languages else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming distance <= 2), keeping each cluster's lowest ID, nulls last."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts containing 80% of a `benchmark` item's 5-word shingles, or all of a shorter item. Keep null texts."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with BPE-dropout, returning `doc_id`, `piece_ids`, `n_pieces` and `lossless`. Null texts have no IDs."""
    return pieces.encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each stage writes a Parquet checkpoint, then frees the previous one."""
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"), ["doc_id"])
    checkpoint = IterationCheckpoint(spark, "corpus")
    for _, stage in STAGES:
        docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline on a directory of tables and write the token IDs as Parquet to a new directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables")
    parser.add_argument("output")
    args = parser.parse_args(arguments)
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
