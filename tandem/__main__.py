"""Run a job from the command line.

    python -m tandem JOB DATA_DIR [--more-than N] [--text FOLDER] [--out FOLDER] [--set NAME=VALUE] [--master URL]

``JOB`` is a job name from ``tandem.plans`` (for example ``companion_pairs`` or
``convoys_from_pair_files``). ``DATA_DIR`` holds the Parquet tables, or the text
exports for ``convoys_from_exports``. Jobs that read lines take those of the text files
in ``--text`` instead of their table. Jobs that write files put them in ``--out``
(default: a new folder under the session's checkpoint folder). ``--more-than`` must be
a whole number. ``--set`` gives any other parameter of the job, for example
``--set min_support=0.05`` or ``--set drop_last_session=true``, and can be repeated.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tandem.operators.encounters import check_threshold
from tandem.plans import baskets, convoys, daily, lines, pairs

MODULES = (pairs, convoys, baskets, daily, lines)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "data_dir"], ["spark", "export_path"]):
                return fn
    raise SystemExit(f"unknown job {name!r}")


def setting(job, text: str) -> tuple[str, object]:
    """``NAME=VALUE`` as a parameter of ``job``, read as whole or decimal number, true, false or text."""
    name, _, value = text.partition("=")
    if name not in list(inspect.signature(job).parameters)[2:]:
        raise SystemExit(f"{job.__name__} has no parameter {name!r}")
    if value in ("true", "false"):
        return name, value == "true"
    for kind in (int, float):
        try:
            return name, kind(value)
        except ValueError:
            continue
    return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tandem", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--more-than", dest="more_than")
    parser.add_argument("--text")
    parser.add_argument("--out")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    kwargs = {}
    params = inspect.signature(job).parameters
    if args.more_than is not None:
        if "more_than" not in params:
            raise SystemExit(f"{args.job} takes no threshold")
        try:
            kwargs["more_than"] = check_threshold(args.more_than)
        except ValueError as e:
            raise SystemExit(str(e)) from None
    if args.text:
        if "text_path" not in params:
            raise SystemExit(f"{args.job} reads no text files")
        kwargs["text_path"] = args.text
    if args.out:
        if "out" not in params:
            raise SystemExit(f"{args.job} writes no files")
        kwargs["out"] = args.out
    kwargs |= dict(setting(job, text) for text in args.settings)

    from tandem.session import build_session

    spark = build_session(args.master)
    result = job(spark, args.data_dir, **kwargs)
    print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
