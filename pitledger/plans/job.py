"""Run the steps of a batch job and publish their output atomically."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.sources.store import Draft, Store

logger = logging.getLogger(__name__)

# A job's steps by name, in execution order. Each writes tables to the run's draft.
Steps = Mapping[str, Callable[[Draft], object]]


def new_run_id() -> str:
    return uuid.uuid4().hex


def _build_log_entry(df: DataFrame, **labels: str | int) -> DataFrame:
    """Build one row with the labels and a `rows` count, which Spark reads from file footers."""
    label_cols = (F.lit(value).alias(name) for name, value in labels.items())
    return df.agg(*label_cols, F.count(F.lit(1)).alias("rows"))


def run_job(
    store: Store,
    job_name: str,
    steps: Steps,
    *,
    run_id: str | None = None,
    after_step: Callable[[str], None] | None = None,
) -> str:
    """Run the steps, record their writes in `run_log`, publish everything and return the run id.

    An interrupted run can be restarted. Rerunning a published run id is a no-op, so scheduler
    retries are safe. `after_step` is called with the name of each completed step.
    """
    if run_id and store.has_run(run_id):
        logger.info("%s: run %s is already published", job_name, run_id)
        return run_id
    run_id = run_id or new_run_id()
    with store.publish(run_id) as draft:
        log_entries = []
        for step_no, (step_name, run_step) in enumerate(steps.items(), start=1):
            run_step(draft)
            labels = {
                "run_id": run_id,
                "job": job_name,
                "step_no": step_no,
                "step": step_name,
            }
            for table, output in draft.writes[len(log_entries) :]:
                log_entries.append(
                    _build_log_entry(draft.scan(output), **labels, table=table)
                )
            logger.info(
                "%s: finished step %d of %d, %s",
                job_name,
                step_no,
                len(steps),
                step_name,
            )
            if after_step:
                after_step(step_name)
        draft.append("run_log", reduce(DataFrame.union, log_entries))
    logger.info("%s: published run %s in %s", job_name, run_id, store.root)
    return run_id
