"""Properties of the physical plans that matter at scale."""

import pytest

from changelake.sources.readers import read_feed
from changelake.plans import analytics, changelog, feeds, layers, quality
from changelake.plans.layers import current_decoded


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    layers.daily_by_property_type,
    layers.refine_marts,
    analytics.monthly_value_rollup,
    analytics.resident_running_balance,
    changelog.current_state,
    changelog.property_value_at_transaction,
    feeds.ingest_metrics,
    quality.check_columns,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text


ALL_BATCH = JVM_ONLY + [
    analytics.top_residents_per_condominium,
    analytics.condominium_activity_summary,
    changelog.orphans_after_changes,
    changelog.property_value_history,
    quality.snapshot_diff,
    quality.check_foreign_keys,
    feeds.hot_key_profile,
    feeds.late_message_report,
    feeds.capture_gaps,
]


@pytest.mark.parametrize("job", ALL_BATCH, ids=[j.__name__ for j in ALL_BATCH])
def test_no_cartesian_products(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_latest_row_is_limited_before_the_shuffle(spark, sf0001):
    text = plan(current_decoded(spark, sf0001, "transacoes"))
    assert "WindowGroupLimit" in text
    limit_at = text.index("WindowGroupLimit")
    assert "Exchange" in text[limit_at:]


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = layers.value_by_resident(spark, sf0001)
    text = current_decoded(spark, sf0001, "transacoes").select("morador_id", "valor_transacao")._jdf.queryExecution().executedPlan().toString()
    assert "kafka_timestamp" not in text.split("ReadSchema")[1].split("\n")[0]
    assert df.count() > 0


def test_topic_filter_reaches_the_scan(spark, sf0001, workdir):
    cores = spark.sparkContext.defaultParallelism
    spark.read.parquet(f"{sf0001}/envelope_feed.parquet").repartition(cores).write.parquet(f"{workdir}/envelope_feed.parquet")
    text = plan(changelog.change_log(spark, workdir))
    assert "RoundRobinPartitioning" not in text
    assert "PushedFilters: [In(topic" in text or "PushedFilters: [IsNotNull(topic), In(topic" in text


def test_feed_is_read_anew_each_time(spark, sf0001, workdir):
    feed = spark.read.parquet(f"{sf0001}/change_feed.parquet")
    feed.where("pmod(xxhash64(partition, offset), 2) = 0").write.parquet(f"{workdir}/change_feed.parquet")
    before = read_feed(spark, workdir, "change_feed").count()
    feed.where("pmod(xxhash64(partition, offset), 2) = 1").write.mode("append").parquet(f"{workdir}/change_feed.parquet")
    assert before < read_feed(spark, workdir, "change_feed").count() == feed.count()
