"""Command-line interface for the corpus jobs. Run ``python -m shelfstats.llm --help`` to list them."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfstats.llm import queries
from shelfstats.session import build_session

JOBS = {
    "fingerprints": queries.document_fingerprints,
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "languages": queries.document_languages,
    "secrets": queries.secret_findings,
    "near-duplicates": queries.near_duplicate_documents,
    "near-duplicate-embeddings": queries.near_duplicate_embeddings,
    "mix": queries.source_mix,
    "pack": queries.packing_plan,
    "archive": queries.archived_pages,
    "contamination": queries.benchmark_overlap,
    "decontaminate": queries.decontaminated_texts,
    "fill-in-middle": queries.infilling_examples,
    "conversation-trie": queries.shared_openings,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="shelfstats.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of <name>.parquet tables"
        )
        subparser.add_argument(
            "--write",
            help="new Parquet path for the whole result (default: print its first rows)",
        )
    subparsers.choices["archive"].add_argument(
        "--folder", required=True, help="new folder for the WARC files"
    )

    options = vars(parser.parse_args(argv))
    job, data_dir, output_path = (
        options.pop(name) for name in ("job", "data", "write")
    )
    result = JOBS[job](
        SparkSession.getActiveSession() or build_session("shelfstats-llm"),
        data_dir,
        **options
    )
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()


if __name__ == "__main__":
    main()
