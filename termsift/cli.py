"""Command line: the five indexing and search commands as Spark jobs.

    python -m termsift.cli wordcount IN OUT
    python -m termsift.cli termfrequency IN OUT
    python -m termsift.cli tfidf IN OUT
    python -m termsift.cli search INDEX OUT TERM [TERM ...]
    python -m termsift.cli rank SCORES OUT

IN is a comma-separated list of text files, folders or globs.  Outputs are
Parquet folders: counts, frequencies and the index as ``term, doc_id,
<value>``, scores as ``doc_id, score``, the ranking as ``position, doc_id,
score``.  Search reads the newest index written by ``tfidf`` into INDEX;
rank reads scores written by ``search``.
"""

from __future__ import annotations

import argparse
import sys

from termsift.plans import jobs
from termsift.session import build_session, read_latest


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="termsift")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("wordcount", "termfrequency", "tfidf"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
    p = sub.add_parser("search")
    p.add_argument("index")
    p.add_argument("output")
    p.add_argument("terms", nargs="+")
    p = sub.add_parser("rank")
    p.add_argument("scores")
    p.add_argument("output")
    parser.add_argument("--master", default=None, help="Spark master; the session's default when omitted")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "wordcount":
        jobs.count_text_files(spark, args.input, args.output)
    elif args.command == "termfrequency":
        jobs.term_frequency_text_files(spark, args.input, args.output)
    elif args.command == "tfidf":
        jobs.tfidf_text_files(spark, args.input, args.output)
    elif args.command == "search":
        jobs.search_job(read_latest(spark, args.index), args.terms, args.output)
    else:
        jobs.rank_job(spark.read.parquet(args.scores), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
