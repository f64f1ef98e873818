"""Ingest laws on the odd-rows copy of the tables: quarantine, one row per key, idempotence."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainlab.sources.ingest import QUOTE_KEY, clean_bars, clean_quotes, quarantined_bars, quarantined_quotes
from chainlab.sources.readers import read_table


def test_quotes_are_unique_and_replay_safe(spark, odd_dir):
    raw = read_table(spark, odd_dir, "option_quotes")
    clean = clean_quotes(raw)
    assert clean.count() == clean.select(*QUOTE_KEY).distinct().count()
    assert clean.filter(~F.col("option_type").isin("call", "put")).count() == 0
    replayed = clean_quotes(raw.unionByName(raw))
    assert clean.exceptAll(replayed).count() == 0 and replayed.exceptAll(clean).count() == 0
    rejected = quarantined_quotes(raw)
    assert rejected.filter(F.col("reject_reason").isNull()).count() == 0
    assert clean.count() <= raw.count() - rejected.count()


def test_bars_latest_restatement_wins(spark, odd_dir):
    raw = read_table(spark, odd_dir, "daily_bars")
    clean = clean_bars(raw)
    assert clean.count() == clean.select("symbol", "bar_date").distinct().count()
    good = raw.join(quarantined_bars(raw).select("symbol", "bar_date", "loaded_at"),
                    ["symbol", "bar_date", "loaded_at"], "left_anti")
    latest = good.groupBy("symbol", "bar_date").agg(F.max("loaded_at").alias("loaded_at"))
    assert clean.join(latest, ["symbol", "bar_date", "loaded_at"], "left_anti").count() == 0
    assert clean_bars(raw.unionByName(raw)).exceptAll(clean).count() == 0


def test_scans_push_filters_down(spark, small_dir):
    from chainlab.sources.sinks import scan_bars, scan_option_chain

    bars = scan_bars(spark, small_dir, ["SPY"], "2024-01-01", "2024-06-30")
    plan = bars._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "SPY" in plan
    rows = bars.select("symbol", "bar_date").collect()
    assert rows and all(r["symbol"] == "SPY" and str(r["bar_date"]) >= "2024-01-01" for r in rows)
    chain = scan_option_chain(spark, small_dir, ["SPY"])
    per_snapshot = chain.groupBy("as_of").agg(F.countDistinct("expiration").alias("n")).collect()
    assert per_snapshot and all(r["n"] == 1 for r in per_snapshot)


def test_union_and_snapshot_round_trip(spark, small_dir, scratch_dir):
    from chainlab.sources.sinks import read_snapshots, union_chains, write_snapshots

    clean = clean_quotes(read_table(spark, small_dir, "option_quotes"), keep_extra=False)
    calls = clean.filter(F.col("option_type") == "call").drop("implied_vol")
    puts = clean.filter(F.col("option_type") == "put")
    both = union_chains([calls, puts])
    assert both.count() == clean.count()
    assert both.filter((F.col("option_type") == "call") & F.col("implied_vol").isNotNull()).count() == 0
    path = f"{scratch_dir}/snapshots"
    write_snapshots(clean, path, ["symbol", "option_type"], fmt="csv")
    back = read_snapshots(spark, path, schema=clean.schema, fmt="csv", partition_by=["symbol", "option_type"])
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_ingests_write_tables_that_a_rerun_leaves_alike(spark, odd_dir, scratch_dir):
    import os

    from chainlab.plans import bar_jobs, quote_jobs

    for job, clean, rejects in [(quote_jobs.ingest_option_quotes, "clean_quotes", "quarantine"),
                                (bar_jobs.ingest_daily_bars, "daily_bars", "daily_bars_quarantine"),
                                (bar_jobs.ingest_vix_daily, "vix_daily", "vix_daily_quarantine")]:
        store = os.path.join(scratch_dir, job.__name__)
        first = job(spark, odd_dir, store)
        rows = sorted(map(str, first.collect()))
        assert rows and spark.read.parquet(os.path.join(store, clean)).count() == len(rows)
        rejected = spark.read.parquet(os.path.join(store, rejects))
        assert rejected.filter("reject_reason IS NULL").count() == 0
        assert sorted(map(str, job(spark, odd_dir, store).collect())) == rows


def test_period_start_follows_the_calendar():
    import datetime as dt

    from chainlab.sources.sinks import period_start

    assert period_start(dt.date(2024, 2, 29), years=2) == dt.date(2022, 2, 28)
    assert period_start(dt.date(2024, 3, 31), months=1, days=1) == dt.date(2024, 2, 28)
    assert period_start(dt.date(2024, 1, 15), months=1) == dt.date(2023, 12, 15)
