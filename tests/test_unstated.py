"""Queries whose rows SQL cannot state exactly: checked against brute-force
versions, bounds, or by round trips of their JSON values."""

import json
import math
import re

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from inkwell.plans import dashboard, ingest, topic


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def test_top5_approx_within_bounds(spark, sf001):
    idx = table(sf001, "index_docs")
    exact = idx["reliability"].dropna().astype(int).value_counts()
    n = int(exact.sum())
    got = {r["bucket"]: r for r in dashboard.reliability_top5_approx(spark, sf001).collect()}
    fifth = sorted(exact.values, reverse=True)[4]
    scores = [b for b in got if b != "Other"]
    assert len(scores) == 5
    for b in scores:
        assert abs(got[b]["n_docs"] - exact[int(b)]) <= 0.005 * n
        assert exact[int(b)] >= fifth - 0.01 * n
    rest = n - sum(exact[int(b)] for b in scores)
    assert abs(got["Other"]["n_docs"] - rest) <= 0.01 * n


def test_distinct_files_approx(spark, sf001):
    idx = table(sf001, "index_docs")
    exact = idx.dropna(subset=["category"]).groupby("category")["file_name"].nunique()
    for r in dashboard.distinct_files_by_category_approx(spark, sf001).collect():
        assert abs(r["n_files"] - exact[r["category"]]) <= 0.05 * max(exact[r["category"]], 1)


def test_size_quantiles_approx(spark, sf001):
    idx = table(sf001, "index_docs").dropna(subset=["category", "file_size_mb"])
    for r in dashboard.size_quantiles_by_category_approx(spark, sf001).collect():
        sizes = sorted(idx.loc[idx["category"] == r["category"], "file_size_mb"].astype(float))
        n = len(sizes)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(sizes) if s == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_files_to_topic_values_parse_to_records(spark, sf001, scratch):
    frames = {(r["path"], r["modificationTime"]): r for r in ingest.files_to_topic(spark, sf001, scratch).collect()}
    records = ingest.build_records(spark, sf001).collect()
    assert len(frames) == len(records)
    for rec in records:
        frame = frames[(rec["path"], rec["modificationTime"])]
        value = json.loads(frame["value"])
        assert frame["topic"] == "docstojson"
        assert set(value) == {"uuid", "file_name", "file_size_mb", "file_extension", "content", "last_edit"}
        for key in ["uuid", "file_name", "file_extension", "content", "last_edit"]:
            assert value[key] == rec[key]
        assert abs(value["file_size_mb"] - rec["file_size_mb"]) <= 1e-7 * max(1.0, rec["file_size_mb"])
    again = ingest.files_to_topic(spark, sf001, scratch)
    assert spark.read.parquet(f"{scratch}/topic").count() == len(records)
    assert again.count() == len(records)


def test_backfill_matches_labels(spark, sf001, scratch):
    stored = topic.enrich_backfill(spark, sf001, scratch)
    cols = ["partition", "offset", "uuid", "file_name", "category", "summary", "reliability"]
    assert stored.select(*cols).exceptAll(topic.enrich_documents(spark, sf001).select(*cols)).count() == 0
    assert stored.count() == topic.enrich_documents(spark, sf001).count()
    stamps = [r["timestamp"] for r in stored.select("timestamp").distinct().collect()]
    assert all(re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\+0000", s) for s in stamps)


def test_enrichment_lag_brute_force(spark, sf001):
    kept = topic.filter_nonempty(spark, sf001).select("partition", "offset", "uuid").toPandas()
    msgs = table(sf001, "messages")[["partition", "offset", "timestamp"]]
    kept = kept.dropna(subset=["uuid"]).merge(msgs, on=["partition", "offset"])
    first = kept.groupby("uuid")["timestamp"].min()
    rep = table(sf001, "model_replies")
    rep = rep[(rep["attempt"] == 1) & rep["uuid"].notna()].sort_values("request_id").groupby("uuid").first()
    docs = pd.DataFrame({"first": first}).join(rep["requested_at"])
    docs["day"] = docs["first"].dt.tz_convert("UTC").dt.date
    docs["lag"] = (docs["requested_at"] - docs["first"]).dt.total_seconds()
    want = docs.groupby("day").agg(n=("first", "size"), called=("requested_at", "count"), mx=("lag", "max"))
    got = {r["day"]: r for r in topic.enrichment_lag(spark, sf001).collect()}
    assert set(got) == set(want.index)
    for day, row in want.iterrows():
        assert got[day]["n_documents"] == row["n"] and got[day]["n_called"] == row["called"]
        if not math.isnan(row["mx"]):
            assert abs(got[day]["max_lag_sec"] - row["mx"]) < 1e-3


def test_call_model_stand_in_labels(spark, sf001, scratch):
    calls = topic.call_model(spark, sf001, out_dir=scratch)
    prompts = topic.build_prompt(spark, sf001)
    assert calls.count() == prompts.count()
    failed = calls.where(F.col("reply").isNull())
    assert failed.where(~F.col("error").startswith("StandInError")).count() == 0


def test_charts_without_error_rows(spark, sf001):
    from inkwell.operators import reports
    idx = spark.read.parquet(f"{sf001}/index_docs.parquet")
    counts = {r["category"]: r["n_docs"] for r in reports.count_by_category(idx, exclude_errors=True).collect()}
    valid = {r["category"]: r["n_docs"] for r in reports.avg_reliability_by_category_valid(idx).collect()}
    assert counts == valid
    scores = {r["reliability"] for r in reports.reliability_share(idx, exclude_errors=True).collect()}
    errors = idx.where((F.col("category") == "error") & (F.col("summary") == "error") & (F.col("reliability") == -1))
    assert errors.count() > 0
    left = idx.where((F.col("reliability") == -1) & ~((F.col("category") == "error") & (F.col("summary") == "error")))
    assert (-1 in scores) == (left.count() > 0)
    dash = reports.dashboard_refresh(idx, exclude_errors=True)
    assert dash.where((F.col("chart") == "count_by_category") & (F.col("bucket") == "error")).count() == \
        (1 if idx.where((F.col("category") == "error") & ~((F.col("summary") == "error")
                                                            & (F.col("reliability") == -1))).count() else 0)


def test_strict_labelling_keeps_only_known_categories(spark, sf001):
    from inkwell.operators import enrich, records
    kept = records.filter_nonempty(records.decode_records(spark.read.parquet(f"{sf001}/messages.parquet")))
    calls = enrich.first_calls(spark.read.parquet(f"{sf001}/model_replies.parquet"))
    labelled = enrich.label_with_replies(kept, calls, strict=True)
    cats = {r["category"] for r in labelled.select("category").distinct().collect()}
    assert cats <= {"personal", "business", "game", "payment", "recipe", "receipt", "other", "error"}
    bad = labelled.where((F.col("category") != "error") & ~F.col("reliability").between(1, 10))
    assert bad.count() == 0 and labelled.count() == kept.count()


def test_classifier_held_out_accuracy(spark, sf001):
    from inkwell.operators import classifier
    rows = classifier.training_rows(spark.read.parquet(f"{sf001}/index_docs.parquet")).withColumn(
        "_fold", F.abs(F.xxhash64("content")) % 5)
    train, test = rows.where(F.col("_fold") != 0), rows.where(F.col("_fold") == 0).withColumn(
        "_id", F.monotonically_increasing_id())
    model = classifier.fit_classifier(train.drop("_fold"))
    predicted = classifier.predict_categories(model, test.select("_id", "content"), ["_id"])
    joined = predicted.join(test.select("_id", F.col("category").alias("truth")), "_id")
    accuracy = joined.where(F.col("category") == F.col("truth")).count() / joined.count()
    majority = test.groupBy("category").count().agg(F.max("count")).first()[0] / test.count()
    assert joined.count() == test.count() and accuracy >= 0.6 and accuracy > majority + 0.2


def test_summary_length_audit_brute_force(spark, sf001):
    from inkwell.plans import dashboard
    idx = table(sf001, "index_docs")
    err = (idx["category"] == "error") & (idx["summary"] == "error") & (idx["reliability"] == -1)
    rows = idx[idx["category"].notna() & idx["summary"].notna() & ~err.fillna(False)].copy()
    rows["words"] = rows["summary"].map(lambda s: len(s.split()))
    want = rows.groupby("category").agg(n=("words", "size"), long=("words", lambda w: int((w >= 25).sum())),
                                        avg=("words", "mean"))
    got = {r["category"]: r for r in dashboard.summary_length_audit(spark, sf001).collect()}
    assert set(got) == set(want.index)
    for cat, row in want.iterrows():
        assert got[cat]["n_docs"] == row["n"] and got[cat]["n_too_long"] == row["long"]
        assert abs(got[cat]["avg_words"] - row["avg"]) < 1e-9
