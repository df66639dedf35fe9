"""Command-line runner for the jobs in ``loomkit.plans``.

    python -m loomkit.cli list
    python -m loomkit.cli similar_movies --tables DIR --movie-id 50 --min-score 0.95
    python -m loomkit.cli word_count_ascii --tables DIR --out DIR/word_counts
    python -m loomkit.cli stream status_counts --input DIR --out DIR --checkpoint DIR --keep-running

Every ``<name>_job(spark, tables_dir, ...)`` function is a command; its
keyword parameters become ``--flags`` typed after their defaults.  Results are
shown (``--show N``) or written as Parquet (``--out``).

``stream`` runs a job over text log files as they land in a folder.  It stops
after the files present, or with ``--keep-running`` when interrupted, and
resumes from its checkpoint folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from loomkit.plans import (
    access_log,
    approximate_neighbours,
    bundles,
    clean_log,
    gap_filling,
    heroes,
    keywords,
    movies,
    people,
    predictions,
    purchases,
    recommendations,
    search_index,
    similarity,
    spells,
    visits,
    weather,
    words,
)
from loomkit.session import RECOMMENDED_CONF
from loomkit.streaming.logs import LOG_STREAMS, run, start_log_stream

MODULES = (
    access_log,
    approximate_neighbours,
    bundles,
    clean_log,
    gap_filling,
    heroes,
    keywords,
    movies,
    people,
    predictions,
    purchases,
    recommendations,
    search_index,
    similarity,
    spells,
    visits,
    weather,
    words,
)


def jobs() -> dict[str, Callable]:
    """Command name -> job function."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.endswith("_job") and callable(fn) and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def _convert(default):
    if isinstance(default, bool):
        return lambda s: s.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int
    if isinstance(default, float):
        return float
    return lambda s: int(s) if s.lstrip("-").isdigit() else s


def build_parser(fn: Callable, command: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=f"loomkit {command}", description=(fn.__doc__ or "").strip() or None)
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet into this new folder")
    for name, param in list(inspect.signature(fn).parameters.items())[2:]:
        default = None if param.default is inspect.Parameter.empty else param.default
        parser.add_argument(f"--{name.replace('_', '-')}", dest=name, type=_convert(default), default=default)
    return parser


def stream_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loomkit stream", description=start_log_stream.__doc__)
    parser.add_argument("job", choices=sorted(LOG_STREAMS))
    parser.add_argument("--input", dest="in_dir", required=True, help="folder that log files land in")
    parser.add_argument("--out", dest="out_dir", required=True, help="folder for the results")
    parser.add_argument("--checkpoint", dest="checkpoint_dir", required=True, help="folder for the stream's progress")
    parser.add_argument("--name", help="name of the query, if not the job's")
    parser.add_argument("--keep-running", action="store_true", help="wait for further files until interrupted")
    parser.add_argument("--files-per-trigger", dest="max_files_per_trigger", type=int)
    return parser


def _session(command: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"loomkit-{command}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    table = jobs()
    if not argv or argv[0] in ("list", "-h", "--help"):
        for name in sorted(table):
            print(name)
        return 0
    command, rest = argv[0], argv[1:]
    if command == "stream":
        options = vars(stream_parser().parse_args(rest))
        run(start_log_stream(_session(f"stream-{options['job']}"), **options))
        return 0
    if command not in table:
        print(f"unknown job {command!r}; try 'list'", file=sys.stderr)
        return 2
    fn = table[command]
    args = vars(build_parser(fn, command).parse_args(rest))
    tables, show, out = args.pop("tables"), args.pop("show"), args.pop("out")
    result = fn(_session(command), tables, **{k: v for k, v in args.items() if v is not None})
    if out:
        result.write.mode("error").parquet(out)
    else:
        result.show(show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
