"""Versioned keyed state on plain Parquet: fold batches of changes into the last state.

There is no table format with ``MERGE`` here, so state is kept as numbered
versions, each in its own folder:

* a *delta* version (``kind=delta/v=<n>``) holds only its batch's winners per key;
* every ``base_every`` versions a *base* (``kind=base/v=<n>``) holds the whole state.

The state at version ``n`` is the last base at or before ``n`` folded with the
deltas after it (greatest order per key wins). A batch therefore writes work in
proportion to its own changes, not to the whole state, and the number of deltas
read is bounded by ``base_every``.

Replaying a batch rewrites the same version from the same inputs, so it leaves the
state unchanged; a stopped job resumes after its last completed version (one
with Spark's ``_SUCCESS`` marker). Delete markers stay in the state, so an older
change that arrives later cannot bring a deleted key back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators.changes import latest_per_key
from changelake.streaming.runner import file_exists, list_children

DEFAULT_BASE_EVERY = 32


def version_path(root: str, version: int, kind: str) -> str:
    return f"{root.rstrip('/')}/kind={kind}/v={version}"


def _complete(spark: SparkSession, path: str) -> bool:
    # A direct write leaves _SUCCESS on commit and a _temporary folder until then; a
    # partitioned write moves the version folder into place only when its job commits.
    return file_exists(spark, f"{path}/_SUCCESS") or not file_exists(spark, f"{path}/_temporary")


def completed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Completed versions and their kind (``base`` or ``delta``); a base wins over a delta."""
    out = {}
    for kind in ("delta", "base"):
        for name, is_dir in list_children(spark, f"{root.rstrip('/')}/kind={kind}"):
            if is_dir and name.startswith("v="):
                v = int(name[2:])
                if _complete(spark, version_path(root, v, kind)):
                    out[v] = kind
    return out


def state_at(spark: SparkSession, root: str, versions: dict[int, str], upto: int, keys: Sequence[str],
             order: Sequence[str], initial: DataFrame | None = None) -> DataFrame | None:
    """The state as of version ``upto`` (inclusive), from the last base and the deltas after it."""
    known = sorted(v for v in versions if v <= upto)
    bases = [v for v in known if versions[v] == "base"]
    start = bases[-1] if bases else None
    parts = [] if start is not None or initial is None else [initial]
    if start is not None:
        parts.append(spark.read.parquet(version_path(root, start, "base")))
    delta_paths = [version_path(root, v, "delta") for v in known if start is None or v > start]
    if delta_paths:
        # One read of all the deltas: Spark lists the folders together.
        schema = parts[0].schema if parts else None
        reader = spark.read.schema(schema) if schema is not None else spark.read
        parts.append(reader.parquet(*delta_paths))
    if not parts:
        return None
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p.select(*combined.columns))
    if len(parts) == 1 and start is not None:
        return combined
    return latest_per_key(combined, list(keys), list(order))


def fold_into_state(
    spark: SparkSession,
    root: str,
    version: int,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    initial: DataFrame | None = None,
    base_every: int = DEFAULT_BASE_EVERY,
    versions: dict[int, str] | None = None,
) -> str:
    """Write state version ``version`` from ``changes`` (and the earlier versions); returns its kind.

    ``versions`` may pass the completed versions already known, to spare a listing.
    """
    versions = dict(completed_versions(spark, root) if versions is None else versions)
    versions.pop(version, None)
    winners = latest_per_key(changes, list(keys), list(order))
    if version % base_every == 0:
        prev = state_at(spark, root, versions, version - 1, keys, order, initial)
        full = winners if prev is None else latest_per_key(prev.unionByName(winners.select(*prev.columns)), list(keys), list(order))
        full.write.mode("overwrite").parquet(version_path(root, version, "base"))
        return "base"
    winners.write.mode("overwrite").parquet(version_path(root, version, "delta"))
    return "delta"


def latest_state(spark: SparkSession, root: str, keys: Sequence[str], order: Sequence[str],
                 initial: DataFrame | None = None) -> DataFrame | None:
    versions = completed_versions(spark, root)
    if not versions:
        return initial
    return state_at(spark, root, versions, max(versions), keys, order, initial)


def fold_backlog(
    spark: SparkSession,
    root: str,
    changes: DataFrame,
    version_col: str,
    keys: Sequence[str],
    order: Sequence[str],
    initial: DataFrame | None = None,
    base_every: int = DEFAULT_BASE_EVERY,
) -> list[int]:
    """Fold every pending batch of ``changes`` (one batch per value of ``version_col``) into state.

    Deltas depend only on their own batch, so all pending deltas are written by one
    partitioned job (dynamic overwrite: a replay replaces exactly its own versions);
    then the newest base that is due is written. Returns the versions written.
    """
    versions = completed_versions(spark, root)
    # The list of batch numbers is small: one per period, bounded by the time span.
    pending = sorted(r[0] for r in changes.select(version_col).distinct().collect() if r[0] not in versions)
    if not pending:
        return []
    batch = changes.where(F.col(version_col).isin(pending))
    winners = latest_per_key(batch, [*keys, version_col], list(order))
    (
        winners.withColumnRenamed(version_col, "v")
        .repartition(F.col("v"), F.pmod(F.xxhash64(*keys), F.lit(8)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("v")
        .parquet(f"{root.rstrip('/')}/kind=delta")
    )
    present = {v for v in pending if file_exists(spark, version_path(root, v, "delta"))}
    for v in pending:
        if v not in present:
            # A batch with no changes still gets its (empty) version.
            spark.createDataFrame([], winners.drop(version_col).schema).write.mode("overwrite").parquet(
                version_path(root, v, "delta")
            )
        versions[v] = "delta"
    # Only the newest base due is written: reads of any version start from the last base at
    # or before it, so earlier versions stay readable from older bases and their deltas.
    due = [v for v in pending if v % base_every == 0]
    if due:
        v = due[-1]
        full = state_at(spark, root, versions, v, keys, order, initial)
        full.write.mode("overwrite").parquet(version_path(root, v, "base"))
        versions[v] = "base"
    return pending
