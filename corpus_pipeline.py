"""Build training sequences from raw documents: filter, deduplicate, tokenise and pack."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.llm import stages
from milepost.llm.packing import assemble_sequences
from milepost.llm.runs import run_stages
from milepost.session import start_session

STAGES = [
    ("quality", stages.keep_good_quality),
    ("language", stages.keep_known_languages),
    ("near_duplicates", stages.keep_one_of_each),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequence chunks."""
    return run_stages(spark, STAGES, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the padded training sequences of a corpus as Parquet."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="folder with the corpus's tables"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    parser.add_argument(
        "--work-dir", help="folder that keeps each stage's result, to resume from"
    )
    args = parser.parse_args(argv)
    chunks = run_stages(start_session(), STAGES, args.input, args.work_dir)
    assemble_sequences(chunks, stages.PACKING).write.parquet(args.output)


if __name__ == "__main__":
    main()
