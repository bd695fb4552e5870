"""Run one job over a folder of Parquet tables and write its result.

    python -m shelfline <job> <tables_dir> <output_dir>

The result is written as Parquet to ``output_dir``.  ``python -m shelfline
list`` prints the job names.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from shelfline.jobs import JOBS


def main(argv: list[str]) -> int:
    if len(argv) == 1 and argv[0] == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__)
        return 2
    name, tables_dir, out = argv
    spark = SparkSession.builder.appName(f"shelfline-{name}").getOrCreate()
    JOBS[name](spark, tables_dir).write.mode("errorifexists").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
