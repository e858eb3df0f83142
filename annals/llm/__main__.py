"""``python -m annals.llm QUERY INPUT_DIR OUTPUT``: write a corpus query's result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from annals.llm import queries
from annals.runtime.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.nearest_embeddings,
        queries.document_likelihoods,
        queries.document_tokens,
        queries.document_languages,
        queries.page_texts,
        queries.rendered_conversations,
        queries.duplicate_groups,
        queries.personal_data,
        queries.benchmark_overlap,
        queries.document_toxicity,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    query_help = [
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    ]
    parser = ArgumentParser(
        prog="annals.llm",
        description="Prepare text corpora for language-model training.",
        epilog="\n".join(query_help).replace("``", "`"),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those below"
    )
    parser.add_argument("input_dir", help="holds each corpus table as <name>.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"annals {args.query}")
    QUERIES[args.query](spark, args.input_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
