"""Run a corpus job on a directory of tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from kithwork.folders import Folder
from kithwork.llm import queries
from kithwork.session import start_session

JOBS = (
    queries.page_texts,
    queries.license_report,
    queries.quality_verdicts,
    queries.documents_without_boilerplate,
    queries.near_duplicate_components,
    queries.training_mix_plan,
    queries.encoding_digests,
    queries.context_budgets,
    queries.token_shard_index,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("kithwork.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--data",
            metavar="FOLDER",
            required=True,
            help="folder that holds TABLE.parquet",
        )
        subparser.add_argument(
            "--save-table",
            metavar="FOLDER",
            required=True,
            help="new folder for the result",
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = start_session(f"kithwork {options.job.__name__}")
    output_dir = Folder(spark, options.save_table).require_new()
    options.job(spark, options.data).write.parquet(output_dir.path)


if __name__ == "__main__":
    main()
