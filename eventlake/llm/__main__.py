"""Run one corpus query: `python -m eventlake.llm NAME --data FOLDER [--output FOLDER]`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from eventlake.llm.queries import QUERIES
from eventlake.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the named query and show its first rows, or write the full result to Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        "eventlake.llm", description="Run one corpus query."
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument(
        "--output", help="write the whole result here instead of showing some rows"
    )
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.name](
        spark or build_session(f"eventlake {args.name}"), args.data
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
