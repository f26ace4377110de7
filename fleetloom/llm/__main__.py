"""CLI for the corpus operators: ``python -m fleetloom.llm <command>``."""

import argparse
import inspect
from collections.abc import Sequence

from fleetloom.llm import queries
from fleetloom.session import build_session

COMMANDS = (
    queries.exact_copy_groups,
    queries.url_verdicts,
    queries.repeated_passages,
    queries.nearest_embeddings,
    queries.page_main_texts,
    queries.packed_pieces,
    queries.personal_data_spans,
    queries.near_copy_classes,
    queries.toxicity_scores,
    queries.sentencepiece_ids,
    queries.whitened_embeddings,
    queries.near_copy_embeddings,
    queries.collapsed_loops,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator on a corpus directory and write the result to a new Parquet directory."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output = options.pop("output")
    command(build_session(), **options).write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetloom.llm")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        doc = inspect.getdoc(command).replace("``", "'")
        subparser = subparsers.add_parser(
            command.__name__, help=doc.split("\n")[0], description=doc
        )
        subparser.add_argument(
            "--corpus", required=True, help="the folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder to write the result to"
        )
        if "tokenizers" in inspect.signature(command).parameters:
            subparser.add_argument(
                "--tokenizers", help="the vocabulary folder; default: $TOKENIZER_DIR"
            )
        subparser.set_defaults(command=command)
    return parser


if __name__ == "__main__":
    main()
