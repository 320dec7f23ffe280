"""Compare sketch-based estimates with exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

from rosterflow.plans.audience.estimates import (
    approx_age_quantiles,
    approx_distinct_users,
    approx_frequent_domains,
    approx_rolling_users,
)
from rosterflow.plans.monitoring.progress import approx_commit_delay
from rosterflow.sinks.tables import read_published
from tests.builders import make_message, make_profile, write_tables
from tests.compare import run_reference_sql


def fetch_accepted_messages(data_dir: str, columns: str) -> list[tuple]:
    return run_reference_sql(data_dir, "accepted_messages").select(columns).fetchall()


def group_by_key(pairs: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        if value is not None:
            groups[key].append(value)
    return groups


def assert_near(estimate: int, values) -> None:
    distinct_count = len(set(values))
    assert abs(estimate - distinct_count) <= max(0.05 * distinct_count, 2)


def assert_quantile(
    estimate: int, values: list[int], quantile: float, tolerance: float
) -> None:
    assert estimate in values
    assert (
        sum(value < estimate for value in values) / len(values) <= quantile + tolerance
    )
    assert (
        sum(value <= estimate for value in values) / len(values) >= quantile - tolerance
    )


def test_distinct_users(spark, data):
    pairs = fetch_accepted_messages(data, "nat, email")
    emails_by_nat = group_by_key(pairs + [(None, email) for _, email in pairs])
    rows = approx_distinct_users(spark, data).collect()
    assert {row.nat: row.messages for row in rows} == {
        nat: len(emails) for nat, emails in emails_by_nat.items()
    }
    for row in rows:
        assert_near(row.approx_users, emails_by_nat[row.nat])


def test_rolling_users_are_estimated_from_compact_daily_sketches(spark, data, tmp_path):
    pairs = fetch_accepted_messages(data, "msg_ts::DATE, email")
    rows = approx_rolling_users(spark, data, str(tmp_path)).collect()
    assert sorted(row.msg_date for row in rows) == sorted({day for day, _ in pairs})
    for row in rows:
        for estimate, window_days in (
            (row.users_day, 1),
            (row.users_week, 7),
            (row.users_total, 10_000),
        ):
            window_start = row.msg_date - timedelta(window_days)
            assert_near(
                estimate,
                (email for day, email in pairs if window_start < day <= row.msg_date),
            )
    sketches = [
        row.users for row in read_published(spark, f"{tmp_path}/daily_users").collect()
    ]
    assert all(len(sketch) < 17_000 and b"example" not in sketch for sketch in sketches)


def test_age_quantiles(spark, data):
    ages_by_nat = group_by_key(fetch_accepted_messages(data, "nat, age"))
    rows = approx_age_quantiles(spark, data).collect()
    assert {row.nat: row.age_count for row in rows} == {
        nat: len(values) for nat, values in ages_by_nat.items()
    }
    for row in rows:
        for estimate, quantile in ((row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)):
            assert_quantile(estimate, ages_by_nat[row.nat], quantile, 0.01)


def test_commit_delays(spark, data):
    delays_by_day = group_by_key(run_reference_sql(data, "commit_delays").fetchall())
    rows = approx_commit_delay(spark, data).collect()
    expected = {
        day: (len(values), max(values)) for day, values in delays_by_day.items()
    }
    assert {row.msg_date: row[1:3] for row in rows} == expected
    for row in rows:
        for estimate, quantile in (
            (row.p50_ms, 0.5),
            (row.p95_ms, 0.95),
            (row.p99_ms, 0.99),
        ):
            assert_quantile(estimate, delays_by_day[row.msg_date], quantile, 0.005)


def assert_frequent_domains(spark, data_dir: str, counts: Counter) -> None:
    rows = approx_frequent_domains(spark, data_dir).collect()
    total_messages = counts.total()
    frequent_domains = {
        domain for domain, count in counts.items() if count >= 0.01 * total_messages
    }
    assert frequent_domains <= {row.email_domain for row in rows}
    for row in rows:
        assert (
            counts[row.email_domain] >= 0.005 * total_messages
            and row.total_messages == total_messages
        )
        assert (
            abs(row.approx_count - counts[row.email_domain]) <= 0.005 * total_messages
        )


def test_frequent_domains(spark, data):
    assert_frequent_domains(
        spark,
        data,
        Counter(domain for (domain,) in fetch_accepted_messages(data, "email_domain")),
    )


def test_frequent_domains_with_long_tail_exceeding_sketch_capacity(spark, tmp_path):
    domains = [
        "just-enough" if n % 100 == 0 else "too-rare" if n % 202 == 1 else f"tail{n}"
        for n in range(30_000)
    ]
    rows = [
        make_message(offset, make_profile(email=f"user@{domain}"))
        for offset, domain in enumerate(domains)
    ]
    assert_frequent_domains(
        spark, write_tables(tmp_path, profile_messages=rows), Counter(domains)
    )
