"""Command line: list the jobs, or run one and write (or show) its result.

    python -m hirelens list
    python -m hirelens run top_companies /data/tables --param n=20 --output /out/top --format json

Jobs are the functions of ``hirelens.plans`` that take ``(spark, tables_dir)``;
``--param name=value`` sets their other parameters (ints and floats are
converted).  Without ``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hirelens.plans import clustering, export, feed, hiring, lines, postings, relations

_MODULES = (postings, relations, feed, hiring, lines, clustering, export)


def jobs() -> dict[str, object]:
    """Every public job function: its first two parameters are ``spark`` and ``tables_dir``."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hirelens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument("--output")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--master")
    run.add_argument("--shuffle-partitions", type=int)
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m hirelens list'")
    params = dict(p.split("=", 1) for p in args.param)
    from hirelens.session import build_session

    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    result = registry[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True).option("escape", '"')
        writer.save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
