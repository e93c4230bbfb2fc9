"""Reports made from stored summaries, restated tax and the encrypted archive, against plain computations."""

import bisect
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from remitlake.plans import operations, privacy
from remitlake.sources.tables import Tables
from tests.conftest import duck
from tests.helpers import bag


def test_period_report_is_close_to_the_exact_values(spark, sf01):
    exact = defaultdict(list)
    for sk, o, d, customer, latency in Tables(spark, sf01).fact.select(
            "date_sk", "origin_country", "destination_country", "customer_sk", "processing_latency_ms").collect():
        day = datetime.strptime(str(sk), "%Y%m%d").date()
        for period, start in (("week", day - timedelta(days=day.weekday())), ("month", day.replace(day=1)),
                              ("quarter", day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)), ("year", day.replace(month=1, day=1))):
            exact[period, start, "all", None, None].append((customer, latency))
            exact[period, start, "corridor", o, d].append((customer, latency))
    rows = operations.period_sla_from_daily_summaries(spark, sf01).collect()
    assert {tuple(r[:5]) for r in rows} == set(exact) and len(rows) == len(exact)
    for r in rows:
        members = exact[tuple(r[:5])]
        values = sorted(v for _, v in members if v is not None)
        assert r.transactions == len(members)
        assert r.unique_customers == pytest.approx(len({c for c, _ in members}), rel=0.05)
        for k, found in ((50, r.p50_latency_ms), (95, r.p95_latency_ms), (99, r.p99_latency_ms)):
            rank = -(-len(values) * k // 100)
            first, last = bisect.bisect_left(values, found) + 1, bisect.bisect_right(values, found)
            assert first <= last and first - 0.01 * len(values) <= rank <= last + 0.01 * len(values)
        assert ("SLA_MET" in r.sla_status) == (r.p99_latency_ms < 1000)


def test_restated_tax_follows_the_updated_versions(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.1"
    got = operations.residency_tax_restatement(spark, folder, out_dir=str(tmp_path))
    con = duck(folder)
    expected = con.execute(f"""
        WITH rows AS (
            SELECT f.date_sk // 10000 AS y, (f.date_sk // 100 % 100 + 2) // 3 AS q, upper(c.residency_cd) AS reported,
                   coalesce((SELECT arg_max(v.residency_cd, v.valid_from) FROM '{tmp_path}/customer_versions/*.parquet' v
                             WHERE v.customer_id = c.customer_id AND v.valid_from <= f.ingestion_timestamp
                               AND (v.valid_to IS NULL OR f.ingestion_timestamp < v.valid_to)), upper(c.residency_cd)) AS restated,
                   f.amount_eur * r.rate_pct AS due, coalesce(f.tax_withheld_eur, 0) AS withheld
            FROM remit_fact f JOIN customer_versions c USING (customer_sk) JOIN tax_rates r USING (tax_period_sk)),
        sides AS (SELECT *, unnest([reported, restated]) AS country, unnest([true, false]) AS before FROM rows)
        SELECT y, q, country, coalesce(sum(due) FILTER (before), 0), coalesce(sum(due) FILTER (NOT before), 0),
               coalesce(sum(withheld) FILTER (before), 0), coalesce(sum(withheld) FILTER (NOT before), 0),
               count(*) FILTER (NOT before AND reported <> restated), count(*) FILTER (before AND reported <> restated)
        FROM sides GROUP BY ALL""").fetchall()
    assert bag(got.collect()) == bag(expected)
    assert sum(r.moved_in for r in got.collect()) > 0


def test_archive_without_the_keys_of_erased_customers(spark, sf01, tmp_path):
    before = {}
    got = privacy.raw_archive_key_erasure(spark, sf01, out_dir=str(tmp_path))
    purged = privacy.erasure_store_purge(spark, sf01).where("store = 'raw_archive'")
    assert bag(got.where("readable").select("msg_id", "payload").collect()) == bag(purged.select("msg_id", "payload").collect())
    messages = Tables(spark, sf01).messages
    assert bag(got.select("msg_id", "publish_time", "channel").collect()) == bag(messages.select("msg_id", "publish_time", "channel").collect())
    assert got.where("readable != (payload IS NOT NULL)").count() == 0
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert report.unreadable_messages == got.where("NOT readable").count() > 0
    for file in tmp_path.rglob("*"):
        before[file] = file.is_file() and b"identifiers" in file.read_bytes()
    assert before and not any(before.values())


def test_audit_reads_only_the_quarter(spark, sf01):
    plan = operations.tax_shortfall_audit(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters: "):][:200]
    assert "20240401" in filters and "20240631" in filters


def test_approximate_percentiles_are_close_in_rank(spark, sf01):
    values = defaultdict(list)
    for day, latency in Tables(spark, sf01).fact.where("processing_latency_ms IS NOT NULL").selectExpr(
            "to_date(ingestion_timestamp)", "processing_latency_ms").collect():
        values[day].append(latency)

    def close(day, found, k):
        members = sorted(values[day])
        rank = -(-len(members) * k // 100)
        first, last = bisect.bisect_left(members, found) + 1, bisect.bisect_right(members, found)
        return first <= last and first - 0.01 * len(members) <= rank <= last + 0.01 * len(members)

    rows = operations.latency_sla(spark, sf01).collect()
    assert len(rows) == 8
    for r in rows:
        assert close(r.query_date, r.p50_latency_ms, 50) and close(r.query_date, r.p95_latency_ms, 95) and close(r.query_date, r.p99_latency_ms, 99)
    assert close(max(values), operations.latency_p99_today(spark, sf01).first()[0], 99)
