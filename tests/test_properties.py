"""Properties of cleaning, RFM and cohorts on generated order lines."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clientele.operators import cohorts, rfm
from clientele.operators.cleaning import clean_lines

SCHEMA = "row_id long, customer_id string, order_id string, order_date timestamp_ntz, sales double"

line = st.tuples(
    st.sampled_from(["A", "B", "C", None]),
    st.sampled_from(["o1", "o2", "o3", None]),
    st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2021, 12, 31)),
    st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-50, max_value=500)),
)


def _frame(spark, lines, copies):
    rows = [(i, *ln) for i, ln in enumerate(lines)]
    rows += [rows[i % len(rows)] for i in range(copies)] if rows else []
    return spark.createDataFrame(rows, SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=25), st.integers(min_value=0, max_value=5))
def test_cleaning_rfm_and_cohort_laws(spark, lines, copies):
    raw = _frame(spark, lines, copies)
    tx = clean_lines(raw, copy_key="row_id").persist()
    assert sorted(clean_lines(tx, copy_key="row_id").collect()) == sorted(tx.collect())
    assert sorted(clean_lines(raw.repartition(3), copy_key="row_id").collect()) == sorted(tx.collect())
    table = rfm.rfm_table(tx)
    revenue = tx.agg(F.sum("sales")).first()[0]
    monetary = table.agg(F.sum("monetary")).first()[0]
    assert (revenue is None and monetary is None) or abs(revenue - monetary) <= 1e-9 * max(1.0, abs(revenue))
    assert table.filter(F.col("recency") < 1).count() == 0
    counts = cohorts.cohort_counts(tx)
    month0 = counts.filter("month_index = 0").agg(F.sum("customers")).first()[0] or 0
    assert month0 == tx.select("customer_id").distinct().count()
    ret = cohorts.retention(counts).filter("month_index = 0").select("retention_pct").distinct().collect()
    assert all(r[0] == 100.0 for r in ret)
    tx.unpersist()
