"""Run a predefined corpus query on an input directory and write the result as Parquet."""

import argparse

from seatwise.llm import queries
from seatwise.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.token_counts,
        queries.language_id,
        queries.jaccard_groups,
        queries.minhash_groups,
        queries.line_dedup,
        queries.quality_grades,
        queries.source_mix,
        queries.nearest_vectors,
        queries.bpe_round_trip,
        queries.token_file_index,
    )
}

if __name__ == "__main__":
    listing = (
        f"  {name:18}{query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m seatwise.llm",
        description=__doc__,
        epilog="\n".join(["queries:", *listing]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="query")
    parser.add_argument("input", help="folder with one <table>.parquet per input table")
    parser.add_argument("out", help="a new folder for the result")
    options = parser.parse_args()
    QUERIES[options.query](build_session(), options.input).write.parquet(options.out)
