"""Published residents can't be told apart or traced back."""

from collections import Counter

import pytest

from changelake.plans import layers, pseudonyms
from changelake.sources import lake


def expected_groups(rows, k):
    """How many residents each (complex, registered) shows, by the rule applied to one resident after another."""
    found, left = Counter(), list(rows)
    for cut in (7, 4, 0):
        def group(row):
            complex_, month = row
            return None if complex_ is None or (cut and month is None) else (complex_, month[:cut] if cut else None)
        sizes = Counter(group(r) for r in left)
        shown = [r for r in left if group(r) is not None and sizes[group(r)] >= k]
        found.update(map(group, shown))
        left = [r for r in left if not (group(r) is not None and sizes[group(r)] >= k)]
    return found + Counter({(None, None): len(left) if len(left) >= k else 0})


@pytest.mark.parametrize("n_rest", [0, 2, 9])
def test_groups_equal_the_rule(spark, n_rest):
    rows = [(1, f"2024-0{m}") for m in (1, 2, 3) for _ in range(2 * m)] + [(2, "2023-01")] * 3 + [(2, None)] * 2 + [(3, "2022-05")] * 5
    rows += [(None, "2024-01"), (9, None), (8, "2021-01")][:n_rest] * 3 if n_rest != 2 else [(None, "2024-01"), (9, None)]
    frame = spark.createDataFrame([(*r, str(i)) for i, r in enumerate(rows)], "condominio_id long, month string, code string")
    got = Counter((r.condominio_id, r.registered) for r in pseudonyms.coarsened(frame, 5).collect())
    assert got == expected_groups(rows, 5)


def test_snapshot_tells_nobody(spark, sf001, workdir):
    got = pseudonyms.publish_pseudonymised_snapshot(spark, sf001, secret="made up for this test", root=workdir).collect()
    residents = layers.residents_snapshot(spark, sf001).collect()
    months = [(r.condominio_id, r.data_registro and r.data_registro.isoformat()[:7]) for r in residents]
    assert Counter((r.condominio_id, r.registered) for r in got) == expected_groups(months, 5)
    codes = {r.resident_code for r in got}
    assert len(codes) == len(got)
    again = pseudonyms.publish_pseudonymised_snapshot(spark, sf001, secret="made up for this test")
    assert {r.resident_code for r in again.collect()} == codes
    other = pseudonyms.publish_pseudonymised_snapshot(spark, sf001)
    assert not codes & {r.resident_code for r in other.collect()}
    transactions = lake.read_mart(spark, workdir, pseudonyms.TRANSACTIONS)
    assert "morador_id" not in transactions.columns and codes & {r[0] for r in transactions.select("resident_code").collect()}
