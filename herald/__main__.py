"""Run one job from the command line.

    python -m herald JOB SOURCE_DIR [--out DIR] [--param NAME=VALUE ...] [--show N] [--local CORES]

Under ``spark-submit`` the job runs on the submitted cluster session;
``--local CORES`` starts a local session instead.

The job's result is written as Parquet to ``--out/result`` (and the job's own
table versions, if it writes any, go under ``--out`` too), or shown when no
``--out`` is given. Parameter values are read as JSON when they parse
(``--param page=2``, ``--param channel=null``) and as text otherwise;
``as_of`` takes an ISO date and time.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import os

from pyspark.sql import SparkSession

from herald.plans import backlog, customers, delivery, exports, ingest, quality, reports, sending, streams, updates
from herald.session import local_session, recommended_conf

MODULES = (reports, customers, quality, sending, delivery, updates, backlog, ingest, exports, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def _value(name: str, text: str):
    if name in ("as_of", "created_before"):
        return dt.datetime.fromisoformat(text)
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="python -m herald", description="Run one herald job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("source_dir")
    parser.add_argument("--out", help="folder for the result and any tables the job writes")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --out is given")
    parser.add_argument("--local", type=int, metavar="CORES", help="run on a local session with this many cores")
    args = parser.parse_args(argv)

    job = registry[args.job]
    params = dict(p.split("=", 1) for p in args.param)
    kwargs = {k: _value(k, v) for k, v in params.items()}
    if args.out and "out_dir" in inspect.signature(job).parameters:
        kwargs["out_dir"] = os.path.join(args.out, "tables")
    existing = SparkSession.getActiveSession()
    if existing is not None:
        spark = existing
    elif args.local:
        spark = local_session(cores=args.local)
    else:
        builder = SparkSession.builder.appName(f"herald {args.job}")
        for key, value in recommended_conf(None).items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    try:
        result = job(spark, args.source_dir, **kwargs)
        if args.out:
            result.write.mode("errorifexists").parquet(os.path.join(args.out, "result"))
        else:
            result.show(args.show, truncate=False)
    finally:
        if existing is None:
            spark.stop()


if __name__ == "__main__":
    main()
