"""Helpers for measuring how much data a job scans and shuffles, using Spark's own metrics."""

from collections import Counter

from matchmart.sources.keyed import KeyedTable


def _find_file_scans(plan):
    node_type = plan.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        yield plan
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _find_file_scans(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _find_file_scans(plan.plan())
    else:
        children = plan.children()
        for i in range(children.size()):
            yield from _find_file_scans(children.apply(i))


def count_scanned_rows(df):
    """Execute a query and count the rows scanned from each dataset in a versioned folder."""
    df.toArrow()
    row_counts = Counter()
    for scan in _find_file_scans(df._jdf.queryExecution().executedPlan()):
        dataset = scan.relation().inputFiles()[0].split("/0000")[0].rpartition("/")[2]
        row_counts[dataset] += scan.metrics().apply("numOutputRows").value()
    return row_counts


def get_final_plan(df):
    """Execute a query and return its final physical plan as a string."""
    df.toArrow()
    return df._jdf.queryExecution().executedPlan().toString()


def track_lookup_scans(monkeypatch):
    """Return a list that records ``(table name, rows scanned)`` for each lookup scan."""
    scans = []
    original_candidates = KeyedTable._candidates

    def tracked_candidates(table, *args):
        df = original_candidates(table, *args)
        scans.append((table.name, count_scanned_rows(df).total()))
        return df

    monkeypatch.setattr(KeyedTable, "_candidates", tracked_candidates)
    return scans


def measure_shuffle_bytes(spark, job):
    """Run a job and return the number of shuffle bytes its tasks wrote."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before
