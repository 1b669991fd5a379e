"""Run one query over a folder of tables and write its result.

    python -m starsmith rate_all_players /data/players /data/out/ratings
    python -m starsmith --list

The result is written as Parquet to the output folder, replacing earlier
output.  Session settings come from ``spark-submit`` or the environment;
``build_session`` adds the library's recommended ones.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starsmith.plans import queries


def query_names() -> list[str]:
    """Every ready-made query of ``starsmith.plans.queries``, in definition order."""
    funcs = [(n, f) for n, f in inspect.getmembers(queries, inspect.isfunction)
             if not n.startswith("_") and f.__module__ == queries.__name__]
    return [n for n, f in sorted(funcs, key=lambda item: inspect.getsourcelines(item[1])[1])]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starsmith", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name; see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to, as Parquet")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in query_names():
            doc = (getattr(queries, name).__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.query and args.tables_dir and args.output):
        parser.error("query, tables_dir and output are required")
    if args.query not in query_names():
        parser.error(f"unknown query {args.query!r}; see --list")
    from starsmith.session import build_session

    spark = build_session(app_name=f"starsmith-{args.query}")
    result = getattr(queries, args.query)(spark, args.tables_dir)
    result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
