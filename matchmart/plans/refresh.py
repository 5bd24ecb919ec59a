"""The weekly refresh: extract, transform and load as one job.

Each stage commits its output together with its input offset, so rerunning the job, or resuming it
after a failure at any point, processes only the outstanding work.
"""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from matchmart.operators.picking import union_by_name
from matchmart.plans.extract import COUNTED_FEEDS, extract, extracted_runs
from matchmart.plans.layers import Layers
from matchmart.plans.load import load_staged
from matchmart.plans.transform import COUNTED_TABLES, transform, transformed_runs
from matchmart.schemas import star
from matchmart.scope import LEAGUE_NAME, NUM_RECENT_MATCHES
from matchmart.sources.deliveries import Deliveries
from matchmart.sources.versions import Version
from matchmart.star.warehouse import STORED_TABLES

log = logging.getLogger(__name__)


def refresh(
    responses: DataFrame,
    layers: Layers,
    recent_matches: int = NUM_RECENT_MATCHES,
    league: str = LEAGUE_NAME,
    retry_after: float = 0,
) -> dict[str, int]:
    """Update the warehouse from the API log and return the number of rows written per dataset.

    A failed stage is retried once after ``retry_after`` seconds.
    """
    stages = {
        "extract": lambda: extract(
            responses, layers.raw, recent_matches, only_new=True
        ),
        "transform": lambda: transform(
            layers.raw, layers.staged, league, only_new=True
        ),
        "load": lambda: load_staged(layers.staged, layers.warehouse),
    }
    start_versions = [
        folder.current() for folder in (layers.raw, layers.staged, layers.warehouse)
    ]
    for name, stage in stages.items():
        _run_with_one_retry(name, stage, retry_after)
    row_counts = _count_rows_written(layers, *start_versions)
    for dataset, row_count in row_counts.items():
        log.info("%s: %d rows written", dataset, row_count)
    return row_counts


def _count_rows_written(
    layers: Layers, raw: Version, staged: Version, warehouse: Version
) -> dict[str, int]:
    """Count the rows written to each raw feed, staged table and warehouse table since the given versions."""
    extracted = extracted_runs(layers.raw, skip=Deliveries(raw).total)
    transformed = transformed_runs(layers.staged, skip=Deliveries(staged).total)
    count_dfs = [
        extracted.select(
            *(col(n).alias(f"raw/{f.name}") for n, f in COUNTED_FEEDS.items())
        ),
        transformed.select(
            *(col(n).alias(f"staged/{t.name}") for n, t in COUNTED_TABLES.items())
        ),
    ]
    warehouse_delta = layers.warehouse.current().since(warehouse)
    for table in star.TABLES:
        batch_df = STORED_TABLES[table].last_batch(warehouse_delta)
        count_dfs.append(batch_df.select(lit(1).alias(f"warehouse/{table.name}")))
    combined_df = union_by_name(count_dfs)
    totals = (
        zeroifnull(F.sum(dataset)).alias(dataset) for dataset in combined_df.columns
    )
    return combined_df.agg(*totals).first().asDict()


def _run_with_one_retry(
    name: str, stage: Callable[[], None], retry_after: float
) -> None:
    try:
        stage()
    except Exception:
        log.exception(
            "The %s stage failed and is tried again in %g s", name, retry_after
        )
        time.sleep(retry_after)
        stage()
