"""Command-line interface for the corpus operators. Each reads one Parquet table and writes a new one."""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pollbook.llm.exact_dedup import drop_copies
from pollbook.llm.language_model import score_documents
from pollbook.llm.mixing import mix_sources
from pollbook.llm.neighbours import nearest_neighbours
from pollbook.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from pollbook.llm.repeats import remove_repeats
from pollbook.llm.secret_scan import BlobLedger, find_secrets
from pollbook.llm.simhash import drop_near_copies
from pollbook.llm.toxicity import drop_toxic, build_seed_model, train_toxicity
from pollbook.llm.url_filter import ALLOW, BLOCK, judge_urls
from pollbook.session import build_session, intermediate_tables

# Options whose values are paths to additional Parquet tables.
_TABLE_OPTIONS = ("rules", "labels", "queries")


def _scan_secrets(versions: DataFrame, ledger: str) -> DataFrame:
    """Scan for secrets, dropping the ``text`` column so that the report does not leak them."""
    return find_secrets(versions, BlobLedger(versions.sparkSession, ledger)).drop(
        "text"
    )


def _drop_toxic(
    documents: DataFrame, labels: DataFrame | None = None, threshold: float = 0.7
) -> DataFrame:
    return drop_toxic(
        documents,
        build_seed_model() if labels is None else train_toxicity(documents, labels),
        threshold,
    )


def _score_language(
    documents: DataFrame, held_out: str = "false", **training
) -> DataFrame:
    return score_documents(documents, expr(held_out), **training)


def _pack_documents(
    documents: DataFrame, capacity: int = 2048, **tokenizing
) -> DataFrame:
    return assemble_sequences(
        pack_pieces(chunk_documents(documents, capacity, **tokenizing), capacity)
    )


_TOKENIZER_OPTIONS = {"--tokenizer": {"help": "a file of the tokenizers library"}}
_COMMANDS = {
    "judge-urls": (
        "add the verdict of allow and block rules on each url",
        judge_urls,
        {
            "--rules": {"required": True, "help": "a table of verdict, host and path"},
            "--default": {
                "choices": [ALLOW, BLOCK],
                "help": "the verdict where no rule fits",
            },
        },
    ),
    "scan-secrets": (
        "report where texts hold secrets, scanning only new contents",
        _scan_secrets,
        {
            "--ledger": {
                "required": True,
                "help": "the folder that remembers earlier scans",
            }
        },
    ),
    "drop-toxic": (
        "drop toxic documents",
        _drop_toxic,
        {
            "--labels": {"help": "a table of doc_id and toxic to learn from"},
            "--threshold": {"type": float},
        },
    ),
    "score-language": (
        "score documents with a language model of the corpus",
        _score_language,
        _TOKENIZER_OPTIONS
        | {
            "--held-out": {"help": "an SQL condition for rows not to train on"},
            "--epochs": {"type": int},
        },
    ),
    "drop-copies": (
        "keep one of the texts that are equal but for white space",
        drop_copies,
        {},
    ),
    "drop-near-copies": (
        "keep one of each group of similar texts",
        drop_near_copies,
        {
            "--shingle-words": {"type": int},
            "--max-distance": {"type": int, "help": "in bits"},
        },
    ),
    "remove-repeats": (
        "cut out passages that occur twice",
        remove_repeats,
        {"--min-bytes": {"type": int}},
    ),
    "find-neighbours": (
        "find the nearest embeddings",
        nearest_neighbours,
        {
            "--queries": {"required": True, "help": "a table of vec_id and embedding"},
            "-k": {"type": int, "help": "neighbours per query"},
            "--confidence": {"type": float},
        },
    ),
    "mix": (
        "repeat and shuffle documents to reach target weights",
        mix_sources,
        {
            "--weights": {
                "type": json.loads,
                "help": "a JSON object of sources and their weights",
            },
            "--epochs": {
                "type": float,
                "help": "the size of the mix, as a multiple of the corpus",
            },
            "--seed": {"type": int},
        },
    ),
    "pack": (
        "tokenize documents and pack them into training sequences",
        _pack_documents,
        _TOKENIZER_OPTIONS
        | {"--capacity": {"type": int, "help": "in tokens"}, "--end-id": {"type": int}},
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pollbook.llm", description="Apply one corpus operator to a Parquet table."
    )
    subparsers = parser.add_subparsers(required=True, metavar="OPERATOR")
    for name, (help_text, operator, options) in _COMMANDS.items():
        # Suppress omitted options so that the operator's own defaults apply.
        subparser = subparsers.add_parser(
            name, help=help_text, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(operator=operator)
        subparser.add_argument("input", help="the table to read")
        subparser.add_argument(
            "output", help="the folder to write, which must not exist"
        )
        for option, settings in options.items():
            subparser.add_argument(option, **settings)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected operator."""
    options = vars(_build_parser().parse_args(arguments))
    operator, input_path, output_path = (
        options.pop(name) for name in ("operator", "input", "output")
    )
    spark = build_session()
    options |= {
        name: spark.read.parquet(options[name])
        for name in _TABLE_OPTIONS
        if name in options
    }
    with intermediate_tables(spark):
        operator(spark.read.parquet(input_path), **options).write.parquet(output_path)
