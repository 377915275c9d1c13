"""Run one job from the command line, locally or under spark-submit (with the
package shipped as a zip through --py-files):

    python -m searchtide top_keywords_with_peak s3://bucket/tables year=2020 n=10
    spark-submit --py-files searchtide.zip searchtide/__main__.py top_keywords_with_peak s3://bucket/tables year=2020

Parameters after the table folder are ``name=value`` pairs passed to the job
(integers are converted). The job writes its outputs under the shared folder
named by ``spark.checkpoint.dir`` (or ``out=<folder>``); the result's row
count and first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from searchtide.plans import jobs
from searchtide.session import apply_scale_settings

# Functions of the jobs module that read one table of the folder.
TABLE_READERS = {"facts", "legacy", "catalog", "requests", "responses", "observations"}

JOB_NAMES = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and name not in TABLE_READERS
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
)


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="searchtide", description="Run a searchtide job over a folder of tables.")
    parser.add_argument("job", choices=JOB_NAMES)
    parser.add_argument("tables_dir")
    parser.add_argument("params", nargs="*", help="name=value job parameters")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.params)
    spark = SparkSession.builder.appName(f"searchtide-{args.job}").getOrCreate()
    apply_scale_settings(spark)
    result = getattr(jobs, args.job)(spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    print(f"{args.job}: {result.count()} rows")
    result.show(20, truncate=False)


if __name__ == "__main__":
    main()
