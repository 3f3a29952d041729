"""Extraction of the daily source snapshot from the warehouse."""

import logging
import time
from datetime import timedelta

from cohortmail.dates import Clock
from cohortmail.operators.registry import LOAD_JOB, get_job_entries, check_freshness
from cohortmail.plans.delivery import record_run
from cohortmail.plans.workspace import Workspace
from cohortmail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def extract_snapshot_if_loaded(
    workspace: Workspace, warehouse: Warehouse, clock: Clock, load_job: str = LOAD_JOB
) -> bool:
    """Extract the day's snapshot if the warehouse registry shows that the load job ran today.

    The load is then also recorded in the workspace registry, which satisfies the daily run's
    upstream gate. Returns whether the snapshot was extracted.
    """
    timer_start = time.monotonic()
    registry_df, _ = warehouse.read(workspace.spark, "run_registry")
    if (
        check_freshness(get_job_entries(registry_df, load_job), clock)
        .filter("is_fresh")
        .isEmpty()
    ):
        log.warning("%s has not loaded the warehouse on %s", load_job, clock.today)
        return False
    warehouse.extract(workspace.snapshots, clock.today)
    record_run(
        workspace.registry,
        load_job,
        clock,
        timedelta(seconds=time.monotonic() - timer_start),
    )
    return True
