"""Laws of numbering and the ordered split on random tables with repeats."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aquifer.operators.numbering import collapse_copies, expand_copies, number_distinct

KEYS = st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5)), min_size=2, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(pairs):
    # Each key maps to one value, repeated a given number of times (copies are identical).
    rows = []
    for key, copies in dict(pairs).items():
        rows += [(key, float(key) * 1.5)] * copies
    return rows


@SETTINGS
@given(pairs=KEYS, ranges=st.integers(1, 5), chunk=st.sampled_from([2, 3, 1 << 16]))
def test_numbering_is_a_gap_free_sort(spark, pairs, ranges, chunk):
    rows = _rows(pairs)
    df = spark.createDataFrame(rows, "ID bigint, x double").repartition(3)
    out = expand_copies(number_distinct(collapse_copies(df), ["ID"], ranges), "n", 0, chunk).collect()
    ordered = sorted(out, key=lambda r: r.n)
    assert [r.n for r in ordered] == list(range(len(rows)))
    assert [r.ID for r in ordered] == sorted(k for k, _ in rows)
