"""Polling for folders whose files may be appended to, modified or repaired."""

import itertools
import logging
import time
from collections.abc import Iterator

from pyspark.sql import SparkSession

from tillhouse.operators.screening import CleaningOptions
from tillhouse.plans.audit import LoadReport
from tillhouse.plans.load import run_load

logger = logging.getLogger(__name__)

POLL_SECONDS = 60


def poll_folder(
    spark: SparkSession,
    folder: str,
    warehouse_path: str,
    options: CleaningOptions = CleaningOptions(),
    pause_seconds: float = POLL_SECONDS,
) -> Iterator[LoadReport | None]:
    """Run incremental loads indefinitely, yielding each poll's report, or None if it failed.

    Each poll lists the whole folder but reads only files that are new, changed or still rejected.
    A failed poll loses no data because the next one completes its work.
    """
    for poll_number in itertools.count(1):
        try:
            report = run_load(spark, folder, warehouse_path, options, only_changed=True)
        except Exception:
            logger.exception("Poll %d failed", poll_number)
            report = None
        yield report
        time.sleep(pause_seconds)
