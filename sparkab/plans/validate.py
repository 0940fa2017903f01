"""Validate an event dataset: ``python -m sparkab.plans.validate EVENTS.parquet [REPORT_FOLDER]``.

Prints the verdict and ends with a failure status if the dataset fails, so a
scheduler stops what depends on it.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from sparkab.operators.quality import DatasetValidationError, fail_unless_passed, validate_dataset


def main(events: str, report_dir: str | None = None) -> int:
    spark = SparkSession.builder.appName("validate-events").getOrCreate()
    verdict = validate_dataset(spark.read.parquet(events), report_dir)
    print(verdict.first().asDict())
    try:
        fail_unless_passed(verdict)
    except DatasetValidationError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main(*sys.argv[1:]))
