"""Messages delivered again in a later micro-batch, and feeds that grow between runs."""

from changelake.functions.codecs import epoch_date, is_json_object, wire_decimal
from changelake.plans import changelog, incremental


def test_incremental_state_takes_later_messages_of_a_finished_day(spark, sf0001, workdir):
    feed = spark.read.parquet(f"{sf0001}/envelope_feed.parquet")
    feed.where("pmod(xxhash64(partition, offset), 2) = 0").write.parquet(f"{workdir}/feeds/envelope_feed.parquet")
    incremental.incremental_merge(spark, f"{workdir}/feeds", root=f"{workdir}/state", period="month")
    feed.where("pmod(xxhash64(partition, offset), 2) = 1").write.mode("append").parquet(f"{workdir}/feeds/envelope_feed.parquet")
    got = incremental.incremental_merge(spark, f"{workdir}/feeds", root=f"{workdir}/state", period="month")
    expected = changelog.current_state(spark, sf0001).select("table_name", "row_id", "lsn")
    assert got.select("table_name", "row_id", "lsn").exceptAll(expected).count() == 0
    assert got.count() == expected.count()


def test_decoders_refuse_trailing_line_breaks_and_second_values(spark):
    # Damaged wire values, made up for the test.
    row = spark.sql("SELECT '19939\n' AS day, 'AhM=\n' AS amount").select(epoch_date("day"), wire_decimal("amount")).first()
    assert tuple(row) == (None, None)
    texts = ['{"a":1}', '{"a":1}{"b":2}', '{"a":1} x {"b":2}', '{"a":1},{"b":2}', '{"a":"}{"} ']
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(is_json_object("t")).collect()]
    assert got == [True, False, False, False, True]
