"""Spark session settings and the shared work folder.

Every job is plain DataFrame code, so the only settings that matter are those
that make results repeatable (UTC session time zone) and let Spark re-plan at
run time (adaptive execution, skew handling, rebalanced writes).
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # The cleaning plans carry many predicates over aliased columns; inferring
    # constraints from them costs more planning time than the not-null
    # filters it would add save (filter pushdown itself is unaffected).
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tripflow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (AQE coalesces small ones); locally pass e.g. ``local[8]`` and 8.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on in an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)


# Adaptive execution may replace a plan whose shuffle output is empty with an
# empty relation, which drops the plan's observed metrics; writes that read
# observed metrics exclude that rule while they run.
KEEP_METRICS_EXCLUDED_RULE = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"


@contextmanager
def metrics_kept(spark: SparkSession):
    """Run a write with observed metrics kept even when its result is empty."""
    key = "spark.sql.adaptive.optimizer.excludedRules"
    before = spark.conf.get(key, None)
    rules = [r for r in (before or "").split(",") if r]
    if KEEP_METRICS_EXCLUDED_RULE not in rules:
        spark.conf.set(key, ",".join(rules + [KEEP_METRICS_EXCLUDED_RULE]))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write intermediate or final tables put them below this
    folder, which on a cluster is shared storage visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example an object-store prefix) before running write jobs")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tripflow/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
