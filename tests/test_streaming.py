"""Streaming jobs stopped and restarted between arrivals end where the batch queries end."""

import os

from recurwise.operators import facts, marts
from recurwise.sources.schemas import SCHEMAS
from recurwise.sources.store import TableStore
from recurwise.streaming import jobs as stream
from recurwise.streaming.changelog import fold, live_versions

import fixture
from compare import diff_rows, rows_of_spark

TABLE = "raw_monthly_lifecycle_metrics"


def _land(spark, folder, rows, i):
    spark.createDataFrame(rows, SCHEMAS[TABLE]).coalesce(1).write.parquet(f"{folder}/b{i:05d}")


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMAS[TABLE]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/b*/*.parquet")


def test_panel_counts_with_late_row_and_restart(spark, scratch):
    src = fixture.sources(spark)
    # arrival order puts A1's December row last: a late row that changes January's previous-row values
    late = [r for r in fixture.METRICS if r[:2] == ("2024-12", "A1")]
    early = [r for r in fixture.METRICS if r[:2] != ("2024-12", "A1")]
    store = TableStore(spark, f"{scratch}/store")
    land, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    _land(spark, land, early[:5], 0)
    _land(spark, land, early[5:], 1)
    stream.start_panel_counts(_stream(spark, land), store, ckpt).awaitTermination()
    _land(spark, land, late, 2)
    _land(spark, land, [fixture.METRICS[2]], 3)  # a re-delivered copy
    stream.start_panel_counts(_stream(spark, land), store, ckpt).awaitTermination()

    all_rows = fixture.METRICS + [fixture.METRICS[2]]
    health = facts.build_health(src.accounts, spark.createDataFrame(all_rows, SCHEMAS[TABLE]), src.invoices)
    assert not diff_rows(rows_of_spark(stream.read_revenue_bridge(store, src.accounts)), rows_of_spark(marts.revenue_bridge(health)))
    assert not diff_rows(rows_of_spark(stream.read_at_risk_accounts(store, src.accounts)), rows_of_spark(marts.at_risk_accounts(health)))


def test_bucket_and_ingest_streams(spark, scratch):
    src = fixture.sources(spark)
    land = f"{scratch}/landing"
    _land(spark, land, fixture.METRICS[:4], 0)
    _land(spark, land, fixture.METRICS[4:], 1)
    store = TableStore(spark, f"{scratch}/store")
    stream.start_renewal_buckets(_stream(spark, land), src.accounts, store, f"{scratch}/ck1").awaitTermination()
    health = facts.build_health(src.accounts, src.metrics, src.invoices)
    assert not diff_rows(rows_of_spark(stream.read_renewal_buckets(store)), rows_of_spark(marts.renewal_buckets(health)))
    for q in stream.start_metrics_ingest(_stream(spark, land), f"{scratch}/out", f"{scratch}/ck2"):
        q.awaitTermination()
    assert stream.read_metrics_ingest(spark, f"{scratch}/out").count() == 9
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 1


def test_new_checkpoint_on_an_old_log_loses_nothing(spark, scratch):
    src = fixture.sources(spark)
    land, store = f"{scratch}/landing", TableStore(spark, f"{scratch}/store")
    _land(spark, land, fixture.METRICS[:4], 0)
    stream.start_renewal_buckets(_stream(spark, land), src.accounts, store, f"{scratch}/first").awaitTermination()
    _land(spark, land, fixture.METRICS[4:], 1)
    again = TableStore(spark, f"{scratch}/store")
    stream.start_renewal_buckets(_stream(spark, land), src.accounts, again, f"{scratch}/second").awaitTermination()
    expected = marts.renewal_buckets(facts.counted_health(src.accounts, src.metrics, src.invoices))
    assert not diff_rows(rows_of_spark(stream.read_renewal_buckets(again)), rows_of_spark(expected))


def test_batch_stored_before_its_checkpoint_commit_runs_again(spark, scratch):
    src = fixture.sources(spark)
    land, ckpt, store = f"{scratch}/landing", f"{scratch}/ckpt", TableStore(spark, f"{scratch}/store")
    _land(spark, land, fixture.METRICS[:4], 0)
    stream.start_renewal_buckets(_stream(spark, land), src.accounts, store, ckpt).awaitTermination()
    last = max(int(f) for f in os.listdir(f"{ckpt}/commits") if f.isdigit())
    for name in (f"{last}", f".{last}.crc"):  # as if the stream had stopped just before writing it
        os.remove(f"{ckpt}/commits/{name}")
    _land(spark, land, fixture.METRICS[4:], 1)
    again = TableStore(spark, f"{scratch}/store")
    stream.start_renewal_buckets(_stream(spark, land), src.accounts, again, ckpt).awaitTermination()
    assert len({v for v, _ in again.committed_paths("renewal_bucket_changes")}) == 2
    expected = marts.renewal_buckets(facts.counted_health(src.accounts, src.metrics, src.invoices))
    assert not diff_rows(rows_of_spark(stream.read_renewal_buckets(again)), rows_of_spark(expected))


def test_folded_log_reads_the_same_from_one_version(spark, scratch):
    src = fixture.sources(spark)
    land, ckpt, store = f"{scratch}/landing", f"{scratch}/ckpt", TableStore(spark, f"{scratch}/store")
    log = "panel_count_changes"
    for i, rows in enumerate([fixture.METRICS[:3], fixture.METRICS[3:6]]):
        _land(spark, land, rows, i)
    stream.start_panel_counts(_stream(spark, land), store, ckpt).awaitTermination()
    store.refresh()
    assert len(live_versions(store, log)) == 2
    fold(store, log, stream.PANEL_STATE, facts.PANEL_COLUMNS)
    assert len(live_versions(store, log)) == 1
    _land(spark, land, fixture.METRICS[6:] + fixture.METRICS[:1], 2)  # new rows, and a copy of a folded one
    again = TableStore(spark, f"{scratch}/store")
    stream.start_panel_counts(_stream(spark, land), again, ckpt).awaitTermination()
    again.refresh()
    assert len(live_versions(again, log)) == 2
    panel = spark.createDataFrame(fixture.METRICS + fixture.METRICS[:1], SCHEMAS[TABLE])
    expected = marts.revenue_bridge(facts.counted_health(src.accounts, panel, src.invoices))
    assert not diff_rows(rows_of_spark(stream.read_revenue_bridge(again, src.accounts)), rows_of_spark(expected))


def test_invoice_and_spend_streams(spark, scratch):
    src = fixture.sources(spark)
    cases = [
        ("raw_invoices", src.invoices, stream.start_invoice_monthly, stream.read_invoice_monthly, facts.invoice_monthly),
        ("raw_marketing_spend", src.spend, stream.start_marketing_rollup, stream.read_marketing_rollup, marts.marketing_rollup),
    ]
    for table, rows, start, read, batch in cases:
        land, store = f"{scratch}/{table}", TableStore(spark, f"{scratch}/store")
        for i in range(2):  # every row arrives twice, so the second batch updates the first one's groups
            rows.coalesce(1).write.parquet(f"{land}/b{i}")
        arriving = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(f"{land}/b*/*.parquet")
        start(arriving, store, f"{scratch}/checkpoint-{table}").awaitTermination()
        assert not diff_rows(rows_of_spark(read(store)), rows_of_spark(batch(rows.unionByName(rows))))


def test_batches_carry_no_running_state(spark, scratch):
    src = fixture.sources(spark)
    for i, rows in enumerate([fixture.METRICS[:4], fixture.METRICS[4:]]):
        _land(spark, f"{scratch}/landing", rows, i)
    src.invoices.coalesce(1).write.parquet(f"{scratch}/invoices/b0")
    invoices = spark.readStream.schema(SCHEMAS["raw_invoices"]).parquet(f"{scratch}/invoices/b*/*.parquet")
    store = TableStore(spark, f"{scratch}/store")
    stream.start_invoice_monthly(invoices, store, f"{scratch}/ck1").awaitTermination()
    stream.start_panel_counts(_stream(spark, f"{scratch}/landing"), store, f"{scratch}/ck2").awaitTermination()
    assert not [c for c in ("ck1", "ck2") if os.path.exists(f"{scratch}/{c}/state")]


def test_panel_stream_begun_anew_counts_no_row_twice(spark, scratch):
    src = fixture.sources(spark)
    land, store = f"{scratch}/landing", TableStore(spark, f"{scratch}/store")
    _land(spark, land, fixture.METRICS[:4], 0)
    stream.start_panel_counts(_stream(spark, land), store, f"{scratch}/first").awaitTermination()
    fold(store, "panel_count_changes", stream.PANEL_STATE, facts.PANEL_COLUMNS)
    _land(spark, land, fixture.METRICS[4:], 1)
    stream.start_panel_counts(_stream(spark, land), store, f"{scratch}/second").awaitTermination()
    fold(store, "panel_count_changes", stream.PANEL_STATE, facts.PANEL_COLUMNS)
    expected = marts.revenue_bridge(facts.counted_health(src.accounts, src.metrics, src.invoices))
    assert not diff_rows(rows_of_spark(stream.read_revenue_bridge(store, src.accounts)), rows_of_spark(expected))


def test_renewal_stream_takes_accounts_that_come_after_their_rows(spark, scratch):
    src = fixture.sources(spark)
    land, ckpt, store = f"{scratch}/landing", f"{scratch}/ckpt", TableStore(spark, f"{scratch}/store")
    _land(spark, land, fixture.METRICS[:4], 0)
    stream.start_renewal_buckets(_stream(spark, land), src.accounts.limit(0), store, ckpt).awaitTermination()
    _land(spark, land, fixture.METRICS[4:], 1)
    stream.start_renewal_buckets(_stream(spark, land), src.accounts, store, ckpt).awaitTermination()
    expected = marts.renewal_buckets(facts.counted_health(src.accounts, src.metrics, src.invoices))
    assert not diff_rows(rows_of_spark(stream.read_renewal_buckets(store)), rows_of_spark(expected))


def test_risk_list_takes_previous_seats_over_gaps_and_other_rows_of_a_month(spark, scratch):
    src = fixture.sources(spark)
    first = next(r for r in fixture.METRICS if r[1] == "A1")

    def row(month, seats, active=1):  # made up for the test
        return (month, "A1", first[2], active, 100, seats, *first[6:])

    rows = [row("2031-03", 10), row("2031-03", 10), row("2030-11", 90), row("2030-11", 70), row("2030-02", 99)]
    land, store = f"{scratch}/landing", TableStore(spark, f"{scratch}/store")
    for i, part in enumerate([rows[:3], fixture.METRICS + rows[3:]]):
        _land(spark, land, part, i)
    stream.start_panel_counts(_stream(spark, land), store, f"{scratch}/ckpt").awaitTermination()
    panel = spark.createDataFrame(fixture.METRICS + rows, SCHEMAS[TABLE])
    got = stream.read_at_risk_accounts(store, src.accounts)
    assert not diff_rows(rows_of_spark(got), rows_of_spark(marts.at_risk_accounts(facts.counted_health(src.accounts, panel, src.invoices))))
    # The list needs no window over all months: older rows are reduced to one per account first.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "max(struct(metric_month" in plan
