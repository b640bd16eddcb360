"""Command line: run one job and write or show its result.

    python -m peoplestar JOB --source DIR [--out DIR] [--param name=value ...] [--show N]

``--source`` is the folder of raw tables (``<table>.parquet``). With ``--out``
the result is written as Parquet into that (new) folder; otherwise the first
``--show`` rows are printed. Parameter values are read as JSON when they
parse (numbers, lists), else as text.
"""

from __future__ import annotations

import argparse
import json

from . import jobs
from .session import build_session


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="peoplestar", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("--source", required=True)
    parser.add_argument("--out")
    parser.add_argument("--param", action="append", default=[])
    parser.add_argument("--show", type=int, default=50)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    fn = getattr(jobs, args.job, None)
    if fn is None or args.job.startswith("_") or not callable(fn):
        parser.error(f"unknown job {args.job}")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(master=args.master)
    df = fn(spark, args.source, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
