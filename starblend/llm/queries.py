"""Queries that run each corpus operator with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
)

from starblend.llm import (
    decontamination,
    language,
    phrases,
    pieces,
    sharding,
    simhash,
    token_files,
    toxicity,
    warc,
)
from starblend.llm.byte_bpe import encode_bytes
from starblend.llm.documents import held_out
from starblend.llm.neighbors import VectorIndex
from starblend.llm.token_counts import count_tokens
from starblend.operators.joins import repartition_if_small
from starblend.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_ID = 1
CONTEXT_TOKENS = 1024
QUERY_STRIDE = 20
N_NEIGHBORS = 20
N_SHARDS = 40


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"), ["doc_id"])


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the `labels` table, excluding held-out documents."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.train_toxicity(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def language_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    """Train a language classifier on the `lang` column, excluding held-out documents."""
    return language.train_language_model(
        _read_documents(spark, data_dir).filter(~held_out())
    )


def dropout_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE-dropout and flag whether its text round-trips."""
    return pieces.encode_pieces(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity `score` and `predicted` label. Training excludes `held_out` documents."""
    score = toxicity.toxicity_score(toxicity_model(spark, data_dir)).alias("score")
    scored_df = _read_documents(spark, data_dir).select(
        "doc_id", held_out().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the fraction of its shingles matched."""
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read them back, returning each document's offset, token count and CRC-32 of its ids."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        _read_documents(spark, data_dir), tokenizer_path, output_dir, END_ID
    )
    tokens_df = token_files.read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability. Training excludes `held_out` documents."""
    prediction = language.identify_language(language_model(spark, data_dir)).alias(
        "found"
    )
    scored_df = _read_documents(spark, data_dir).select(
        "doc_id", held_out().alias("held_out"), prediction
    )
    return scored_df.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate component."""
    components_df = simhash.simhash_components(_read_documents(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 inner-product neighbors of every 20th embedding, with the measured recall."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    result = VectorIndex.build(embeddings_df).search(
        embeddings_df.filter(col("vec_id") % QUERY_STRIDE == 0), N_NEIGHBORS
    )
    return result.neighbors.withColumn("measured_recall", lit(result.recall))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the 1,024-token context window."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC and read them back through the index.

    Returns each payload's size and digest, and which record stores it.
    """
    output_dir = new_scratch_path(spark, "warc")
    records_df = warc.read_records(
        warc.write_warc(read_table(spark, data_dir, "pages"), output_dir), output_dir
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 40 shards, balanced by row count and stratified by source.

    `size` is the text length in bytes plus 16 bytes of record overhead. `law` names the balancing criterion.
    `grown_shard` is null because adding a shard would move rows between the existing ones.
    """
    text = coalesce(col("text").cast("binary"), lit(b""))
    size = (length(text).cast("long") + 16).alias("size")
    checksum = crc32(text).alias("text_crc32")
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id", size, checksum, "source"
    )
    sharded_df = sharding.assign_shards(
        metadata_df, N_SHARDS, keys=["doc_id", "size", "text_crc32"]
    )
    balance_by = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_by,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, with a minimum count of ten."""
    return phrases.find_collocations(
        phrases.frequent_phrases(_read_documents(spark, data_dir))
    )


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and the SHA-256 digests of its ids and decoded text."""
    encoded_df = encode_bytes(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir),
        with_decoded=True,
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
