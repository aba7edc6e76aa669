"""Writers and readers round-trip exactly."""

import datetime as dt
import os
import tempfile

from clientele.operators.rfm import Scaler
from clientele.sources.model_store import SavedRun, load_latest_run, read_model_store, save_run


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_model_run_round_trip(spark):
    run = SavedRun(run_id=7, trained_at=dt.datetime(2025, 1, 2, 3, 4, 5),
                   scaler=Scaler(mean={"recency": 1.0, "log_frequency": 2.0, "log_monetary": 3.0},
                                 std={"recency": 4.0, "log_frequency": 1.0, "log_monetary": 6.0}),
                   centroids={0: (0.1, 0.2, 0.3), 1: (-1.0, 0.5, 2.0)},
                   bgnbd={"r": 1.5, "alpha": 200.0, "a": 0.5, "b": 3.0, "penalizer": 0.01},
                   gamma_gamma=None, meta={"best_k": 2.0, "avg_ltv": None})
    store = os.path.join(_fresh("clientele-store-"), "store")
    save_run(spark, run, store)
    older = SavedRun(run_id=3, trained_at=dt.datetime(2024, 1, 1), scaler=run.scaler, centroids={0: (0.0, 0.0, 0.0)})
    save_run(spark, older, store)
    back = load_latest_run(read_model_store(spark, store))
    assert back == run


def test_strict_date_parsing_raises(spark):
    import pytest
    from clientele.operators.cleaning import UnparseableDates, coerce_numeric, parse_date_columns
    # Invented text fields, one with an impossible date and one with a malformed amount.
    df = spark.createDataFrame([("1/2/2024", "12.5"), ("2024-13-45", "12d"), (None, "NA")], "d string, s string")
    with pytest.raises(UnparseableDates):
        parse_date_columns(df, ["d"])
    lenient = parse_date_columns(df, ["d"], strict=False).collect()
    assert [r["d"] for r in lenient] == [dt.datetime(2024, 1, 2), None, None]
    assert [r["s"] for r in coerce_numeric(df, ["s"]).collect()] == [12.5, None, None]


def test_nested_report_layout(spark, small_dir):
    from clientele.plans import model_jobs
    from clientele.plans.common import latest_run
    run = latest_run(spark, small_dir)
    flat = model_jobs.evaluate_models(spark, small_dir, run)
    nested = model_jobs.nested_report(flat, run).first()
    assert set(nested["eda"].asDict()) >= {"total_revenue", "date_range", "top_region"}
    assert nested["model_artifacts"]["kmeans"]["exists"] is True
    assert set(nested["sanity_checks"]) == {"ltv_in_range", "revenue_positive", "min_customers", "bgnbd_exists"}


def test_order_export_csv(spark):
    import pytest
    from clientele.operators.cleaning import UnparseableDates, clean_lines
    from clientele.operators.rfm import rfm_table
    from clientele.sources.csv_export import read_order_export
    folder = _fresh("clientele-export-")
    # Invented export lines: a quoted product name with doubled quotes and a comma,
    # a Latin-1 accent, an 'NA' amount and a return.
    text = ('Row ID,Order ID,Order Date,Ship Date,Customer ID,Customer Name,Segment,Region,Category,'
            'Product Name,Sales,Quantity,Discount,Profit\n'
            '1,o1,1/31/2020,2/2/2020,A,Zo\xeb Ahn,Consumer,West,Tech,"Chair 11"" x 48"", Smoke",100,2,0,10\n'
            '2,o2,2020-02-01,2020-02-03,A,Zo\xeb Ahn,Consumer,West,Tech,Desk,NA,1,0,1\n'
            '3,o3,2020-02-01 10:30:00,,B,Bo Li,Corporate,East,Office,Pen,-5,1,0,-1\n')
    with open(os.path.join(folder, "export.csv"), "wb") as fh:
        fh.write(text.encode("latin-1"))
    df = read_order_export(spark, folder)
    rows = {r["row_id"]: r for r in df.collect()}
    assert rows[1]["product_name"] == 'Chair 11" x 48", Smoke' and rows[1]["customer_name"] == "Zo\xeb Ahn"
    assert rows[1]["order_date"] == dt.datetime(2020, 1, 31) and rows[2]["sales"] is None
    assert rows[3]["order_date"] == dt.datetime(2020, 2, 1, 10, 30) and rows[3]["ship_date"] is None
    assert df.schema["quantity"].dataType.typeName() == "integer" and rows[1]["batch_ts"] is None
    got = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"]) for r in rfm_table(clean_lines(df)).collect()}
    assert got == {"A": (1, 1, 100.0)}
    bad = os.path.join(_fresh("clientele-export-bad-"), "export.csv")
    with open(bad, "w") as fh:
        fh.write("Row ID,Order Date,Customer ID,Sales\n1,31/12/2024,A,5\n")
    with pytest.raises(UnparseableDates):
        read_order_export(spark, os.path.dirname(bad))
