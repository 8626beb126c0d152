"""Streaming jobs: restarts lose and repeat nothing, and results equal the batch results."""

import datetime as dt
import json
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changelake.operators.changes import flat_rows
from changelake.sources.readers import read_feed
from changelake.spec import PROPERTY_CATALOG
from changelake.streaming import  transactions


def split_feed(src_dir, name, dst_dir, parts):
    """Copy a feed table into a folder of ``parts`` files, split by offset, to replay in steps."""
    table = pq.read_table(f"{src_dir}/{name}.parquet").sort_by("offset")
    folder = f"{dst_dir}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    size = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = f"{dst_dir}/part-{name}-{i}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    return folder, files


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


LANDED = ["table_name", "kafka_partition", "kafka_offset", "transacao_id", "valor_transacao", "nome", "data_registro"]


@pytest.fixture(scope="module")
def feeds_in_many_files(spark, tmp_path_factory):
    """Made-up messages of every table, five files to a feed, and the raw tables."""
    root = str(tmp_path_factory.mktemp("feeds"))
    row = {f"{name}_id": 1 for name in ("transacao", "imovel", "morador", "condominio")} | {"data_transacao": 19900, "valor_transacao": "AQ=="}
    for k in range(5):
        change = {"before": None, "after": row, "op": "c", "ts_ms": 9000 + k, "source": {"ts_ms": 8000 + k, "lsn": k, "txId": k}}
        sent = {"change_feed": [(f"source.public.{t}", row) for t in PROPERTY_CATALOG.names],
                "envelope_feed": [(f"dbserver1.public.{t}", change) for t in PROPERTY_CATALOG.names],
                "transaction_feed": [("dbserver1.transaction", {"status": "END", "id": f"{k}:{k}", "event_count": 4})]}
        for feed, messages in sent.items():
            os.makedirs(f"{root}/{feed}.parquet", exist_ok=True)
            rows = [{"key": b"k", "value": json.dumps(body).encode(), "topic": topic, "partition": 0, "offset": k,
                     "timestamp": dt.datetime(2024, 11, 1, tzinfo=dt.UTC)} for topic, body in messages]
            table = pa.Table.from_pylist(rows)
            pq.write_table(table.set_column(3, "partition", table["partition"].cast("int32")), f"{root}/{feed}.parquet/{k}.parquet")
    raw = flat_rows(read_feed(spark, root, "change_feed"), PROPERTY_CATALOG)
    for name in ("transacoes", "imoveis"):
        raw.where(F.col("table_name") == name).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    transactions.stream_whole_transactions,
])
def test_number_of_micro_batches_does_not_follow_number_of_files(spark, feeds_in_many_files, workdir, job):
    job(spark, feeds_in_many_files, root=f"{workdir}/lake")
    batches = [n for folder, _, names in os.walk(f"{workdir}/lake") if folder.endswith("/commits") for n in names if n.isdigit()]
    assert batches and max(map(int, batches)) <= 1  # one with data; a watermark may add one without
