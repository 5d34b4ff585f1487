"""End-to-end pipeline: mode-specific bronze ingestion, followed by silver and gold."""

from __future__ import annotations

import logging
from datetime import date
from enum import Enum

from playlake.bronze.full_load import full_load
from playlake.bronze.incremental import PAGE_SIZE, KeysetLoad, OffsetLoad
from playlake.gold.jobs import build_gold
from playlake.lake import Lake
from playlake.silver.jobs import build_silver
from playlake.sources.database import Source

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold")


class RunMode(str, Enum):
    """Ingestion mode: load users and movies, load new watch history, or skip loading as the stream populates bronze."""

    FULL = "FULL"
    INCREMENTAL = "INCREMENTAL"
    KAFKA_STREAM = "KAFKA_STREAM"


def run(
    mode: RunMode | str,
    lake: Lake,
    run_date: date,
    source: Source | None = None,
    *,
    slices: int | None = None,
    page_size: int = PAGE_SIZE,
    pages: int | None = 1,
    keyset: bool = False,
    through: str = "gold",
) -> None:
    """Run the stages in order, up to and including `through`.

    If a stage fails, downstream stages do not run. Every stage is safe to retry, so an interrupted run can simply be
    restarted. `slices` applies to full loads; `page_size`, `pages` (None for all) and `keyset` apply to
    incremental loads. An empty lake needs a full load first, since silver requires users and movies.
    """
    mode = RunMode(mode)
    if through not in STAGES:
        raise ValueError(f"the stages are {', '.join(STAGES)}, not {through}")
    if source is None and mode is not RunMode.KAFKA_STREAM:
        raise ValueError(f"mode {mode.value} needs a source database")

    def load_bronze() -> None:
        if mode is RunMode.FULL:
            full_load(source, lake, slices)
        elif mode is RunMode.INCREMENTAL and keyset:
            KeysetLoad(
                source=source, lake=lake, page_size=page_size, run_date=run_date
            ).run(pages)
        elif mode is RunMode.INCREMENTAL:
            OffsetLoad(source=source, lake=lake, page_size=page_size).run(pages)

    jobs = {
        "bronze": load_bronze,
        "silver": lambda: build_silver(lake, run_date),
        "gold": lambda: build_gold(lake),
    }
    for stage in STAGES[: STAGES.index(through) + 1]:
        log.info("%s run of %s: %s", mode.value, run_date, stage)
        jobs[stage]()
