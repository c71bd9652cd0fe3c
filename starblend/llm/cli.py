"""The command line of the corpus operators. Every output goes to a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from starblend.llm import queries
from starblend.llm.byte_bpe import encode_bytes
from starblend.llm.conversations import repair_conversations
from starblend.llm.neighbors import VectorIndex
from starblend.llm.sharding import write_shards
from starblend.llm.token_files import write_token_files
from starblend.llm.warc import read_index, read_pages, write_warc
from starblend.session import build_session

REPORTS = {
    "pieces": queries.dropout_pieces,
    "toxicity": queries.toxicity_scores,
    "contamination": queries.benchmark_contamination,
    "languages": queries.language_predictions,
    "duplicates": queries.near_duplicate_components,
    "neighbors": queries.nearest_neighbors,
    "token-counts": queries.document_token_counts,
    "phrases": queries.phrase_collocations,
}


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one operator on a folder of tables and store its result as Parquet."""
    REPORTS[args.name](spark, args.tables).write.parquet(args.output)


def tokens(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write documents as binary token files."""
    write_token_files(
        spark.read.parquet(args.documents), args.tokenizer, args.output, args.end_id
    )


def encode(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store each document's byte-level BPE ids as Parquet."""
    encode_bytes(spark.read.parquet(args.documents), args.ranks).write.parquet(
        args.output
    )


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store conversations as repaired so that user and assistant take turns, with the edits that it took."""
    repair_conversations(spark.read.parquet(args.conversations)).write.parquet(
        args.output
    )


def shards(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write documents as shuffled shards that each match the mixture of sources."""
    write_shards(
        spark.read.parquet(args.documents), args.output, args.count, seed=args.seed
    )


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write pages as WARC files with an index."""
    write_warc(spark.read.parquet(args.pages), args.output)


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the pages whose index rows meet a condition out of WARC files."""
    read_pages(
        read_index(spark, args.archive).filter(args.where), args.archive
    ).write.parquet(args.output)


def index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index embeddings for any number of later searches."""
    VectorIndex.build(spark.read.parquet(args.embeddings)).save(args.output)


def search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find each query's nearest embeddings in a stored index."""
    found = VectorIndex.load(spark, args.index).search(
        spark.read.parquet(args.queries), args.count, args.recall
    )
    found.neighbors.write.parquet(args.output)
    print(f"measured recall {found.recall:.3f} with {found.n_probes} probes")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m starblend.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True)

    def command(run: Callable, source: str) -> argparse.ArgumentParser:
        own = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        own.add_argument(source)
        own.add_argument("output")
        return own

    command(report, "tables").add_argument("--name", required=True, choices=REPORTS)
    tokenizing = command(tokens, "documents")
    tokenizing.add_argument(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    tokenizing.add_argument(
        "--end-id", required=True, type=int, help="the id that closes each document"
    )
    command(encode, "documents").add_argument(
        "--ranks", required=True, help="a rank file of tiktoken"
    )
    command(repair, "conversations")
    sharding = command(shards, "documents")
    sharding.add_argument(
        "--count", required=True, type=int, help="the number of shards"
    )
    sharding.add_argument("--seed", type=int, default=0)
    command(archive, "pages")
    command(extract, "archive").add_argument(
        "--where", default="true", help="SQL over the index's columns"
    )
    command(index, "embeddings")
    searching = command(search, "queries")
    searching.add_argument(
        "--index", required=True, help="the output of the index command"
    )
    searching.add_argument(
        "--count", type=int, default=queries.N_NEIGHBORS, help="the neighbors per query"
    )
    searching.add_argument(
        "--recall",
        type=float,
        default=0.95,
        help="the share of the true neighbors to find",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(arguments)
    args.run(build_session(), args)
