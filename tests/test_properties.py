"""Property tests: blocked running scans equal a sequential model for any block size."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rivulet.operators.prefix import Agg, running

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    data = [(i * 3 + 1, k, i, v) for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, id string, ts long, vc int"), data


@SETTINGS
@given(rows=rows_strategy, block=st.integers(1, 20))
def test_running_kinds_match_model(spark, rows, block):
    df, data = frame(spark, rows)
    out = running(
        df,
        ["id"],
        "seq",
        [
            Agg("s", "sum", F.col("vc").cast("long")),
            Agg("n", "count", F.col("vc")),
            Agg("lo", "min", F.col("vc")),
            Agg("hi", "max", F.col("vc")),
            Agg("last", "last", F.col("vc")),
            Agg("prev_hi", "max", F.col("vc"), exclusive=True),
        ],
        block_rows=block,
    )
    got = {r.seq: (r.s, r.n, r.lo, r.hi, r["last"], r.prev_hi) for r in out.collect()}
    seen: dict[str, list] = {}
    for seq, key, _, v in data:
        before = [x for x in seen.get(key, []) if x is not None]
        seen.setdefault(key, []).append(v)
        vals = [x for x in seen[key] if x is not None]
        expected = (
            sum(vals) if vals else None,
            len(vals),
            min(vals) if vals else None,
            max(vals) if vals else None,
            vals[-1] if vals else None,
            max(before) if before else None,
        )
        assert got[seq] == expected
