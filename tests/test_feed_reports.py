"""Feed scans, checks and reports against plain versions over the given fetch attempts."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from caudal import jobs
from caudal.plans import load
from caudal.sources.tables import read_table
from caudal.spec import CONTRACT_COLUMNS, DATA_COLUMNS
from tests.compare import spark_rows
from tests.test_landing import pages


def records(r):
    """The array in an accepted response, else None."""
    try:
        found = json.loads(r.body, parse_float=str, parse_int=str) if r.http_status == 200 else None
    except (TypeError, ValueError):
        return None
    return found if isinstance(found, list) else None


class Feed:
    """What a plain reader makes of fetch attempts."""

    def __init__(self, rows):
        self.attempts = defaultdict(lambda: defaultdict(list))
        for r in sorted(rows, key=lambda r: (r.attempt, r.requested_at, r.fetch_id)):
            self.attempts[r.run_id][r.page_offset].append(r)
        self.used = {run: {o: next((a for a in tries if records(a) is not None), None) for o, tries in sorted(found.items())}
                     for run, found in self.attempts.items()}

    def scan(self, run):
        """Counted pages as ``(offset, used attempt)``, and the first one that failed."""
        out = []
        for offset, used in self.used[run].items():
            if used and not records(used):
                break
            out.append((offset, used))
        return out, next((o for o, used in out if not used), None)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def feed(spark, tables):
    return Feed(read_table(spark, tables, "feed_pages").collect())


def test_scan_and_records_of_a_run(spark, tables, feed):
    run = next(r for r in sorted(feed.used) if feed.scan(r)[1] is None)
    scanned = feed.scan(run)[0]
    assert spark_rows(jobs.paged_json_scan(spark, tables, run)) == Counter((o, len(feed.attempts[run][o]), used.body) for o, used in scanned)
    numbered = [(o, pos, record) for o, used in scanned for pos, record in enumerate(records(used))]
    assert spark_rows(jobs.row_ordinal(spark, tables, run)) == Counter((o, pos, seq) for seq, (o, pos, _) in enumerate(numbered))
    values = lambda record: tuple(record.get(c) for c in DATA_COLUMNS)
    assert spark_rows(jobs.json_page_decode(spark, tables, run)) == Counter((seq, o, *values(r)) for seq, (o, _, r) in enumerate(numbered))
    assert spark_rows(jobs.union_pages(spark, tables, run)) == Counter((o, pos, *values(r)) for o, pos, r in numbered)
    report = jobs.run_etl(spark, tables, run).first()
    codes = {r.get("codigohabilitacionsede") for _, _, r in numbered if any(v is not None for v in r.values())}
    assert tuple(report)[:5] == (len(numbered), len(codes), len(numbered) + len(codes), 0, 0)


def test_pages_and_attempts(spark, tables, feed):
    counts, health, exhausted, retries, late = Counter(), Counter(), Counter(), Counter(), Counter()
    seconds = lambda a, b: (a - b).total_seconds()
    for run, found in feed.attempts.items():
        used = [(o, len(records(a)), a.page_limit) for o, a in feed.used[run].items() if a]
        ends = any(n == 0 for _, n, _ in used)
        counts.update((run, o, n, n < limit and any(m for p, m, _ in used if p > o), ends) for o, n, limit in used)
        counts[run, None, sum(n for _, n, _ in used), None, ends] += 1
        tries = [a for page in found.values() for a in page]
        health[(run, len(found), len(tries), sum(records(a) is not None for a in tries), sum(a.http_status is None for a in tries),
                sum(a.http_status not in (None, 200) for a in tries), sum(a.http_status == 200 and records(a) is None for a in tries),
                sum(not a for a in feed.used[run].values()), sum(len(page) > 1 for page in found.values()))] += 1
        for offset, page in found.items():
            times = [a.requested_at for a in page]
            if not feed.used[run][offset]:
                exhausted[run, offset, len(page), page[-1].http_status, str(min(times)), str(max(times))] += 1
            for before, a in zip(page, page[1:]):
                if a.attempt > 1:
                    wait, required = seconds(a.requested_at, before.requested_at), 10.0 * 2 ** (a.attempt - 2)
                    retries[run, offset, a.attempt, wait, required, wait >= required] += 1
        latest = None
        for a in sorted(tries, key=lambda a: a.fetch_id):
            if latest and latest > a.requested_at:
                late[run, a.fetch_id, str(a.requested_at), str(latest), seconds(latest, a.requested_at)] += 1
            latest = max(latest or a.requested_at, a.requested_at)
    assert spark_rows(jobs.page_record_counts(spark, tables)) == counts
    assert spark_rows(jobs.page_fetch_health(spark, tables)) == health
    assert spark_rows(jobs.exhausted_pages(spark, tables)) == exhausted
    assert spark_rows(jobs.retry_backoff_check(spark, tables)) == retries
    assert spark_rows(jobs.late_fetch_attempts(spark, tables)) == late
    assert retries


def test_required_rows_and_columns(spark, tables, feed):
    rows, columns, found = Counter(), Counter(), Counter()
    for run in feed.used:
        scanned, failed = feed.scan(run)
        decoded = [] if failed is not None else [r for _, used in scanned for r in records(used)]
        rows[run, None if failed is not None else len(decoded), failed is None and len(decoded) > 0] += 1
        if failed is None and all(isinstance(r, dict) for r in decoded):
            first = {}
            for seq, record in enumerate(decoded):
                for key in record:
                    first.setdefault(key, seq)
            missing = tuple(c for c in CONTRACT_COLUMNS if c not in first)
            columns[run, missing, not missing] += 1
            found.update((run, c, i, seq, c in CONTRACT_COLUMNS) for i, (c, seq) in enumerate(first.items(), 1))
    assert spark_rows(jobs.require_rows(spark, tables)) == rows
    assert spark_rows(jobs.require_columns(spark, tables)) == columns
    assert spark_rows(jobs.feed_column_discovery(spark, tables)) == found
