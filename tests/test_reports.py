"""Test the reports on small synthetic datasets against hand-calculated results."""

from datetime import date, timedelta
from itertools import count

import pytest

from cohortmail.cli import discover_queries
from cohortmail.dates import TODAY, Days
from cohortmail.operators.registry import AUDIENCE_JOB
from tests.support import (
    Subscribers,
    to_multiset,
    make_catalog_row,
    digest,
    to_quoted_csv,
    utc,
)

ONE_STEP_CATALOG = [make_catalog_row("A", age_days=3)]
CLUB_UNLESS_PRINT_CATALOG = [
    make_catalog_row("A", age_days=3, only_code="CLUB", unless_code="PRINT")
]
U1, U2, U3, U4 = (f"u{n}@example.com" for n in range(1, 5))


def day(offset: int) -> date:
    return TODAY + timedelta(offset)


def token(offset: int, segment_key: str = "A") -> str:
    return digest(f"{day(offset)}|paso {segment_key}")


def endpoint(address, send_token, at="2024-01-30 08:00", **overrides):
    defaults = {"project_id": "project-1", "channel_type": "EMAIL", "opt_out": "NONE"}
    return {
        **defaults,
        "address": address,
        "send_token": send_token,
        "imported_at": utc(at),
        **overrides,
    }


def bounce(destination, at=None):
    return {"destination": destination, "bounced_at": at and utc(at)}


def build_job_attempts(*rows):
    """Build attempts from (job, start, finish[, overrides]) tuples, with IDs starting at 1."""
    return [
        {
            "attempt_id": attempt_id,
            "job": job,
            "started_at": utc(start),
            "test_mode": False,
        }
        | {"finished_at": finish and utc(finish)}
        | dict(*overrides)
        for attempt_id, (job, start, finish, *overrides) in enumerate(rows, start=1)
    ]


@pytest.fixture
def report(spark, tmp_path):
    input_dirs = (tmp_path / f"in{n}" for n in count())

    def run_report(
        name,
        subscribers=None,
        segment_catalog=ONE_STEP_CATALOG,
        query_args=(),
        **tables,
    ):
        subscribers = subscribers or Subscribers()
        data_dir = subscribers.write(
            next(input_dirs), segment_catalog=segment_catalog, **tables
        )
        return to_multiset(discover_queries()[name](spark, data_dir, *query_args))

    return run_report


def test_catch_up_uses_local_dates_and_ignores_test_and_unfinished_runs(report):
    subscribers = Subscribers()
    for age in range(3, 9):
        subscribers.add(age, age=age)
    attempts = build_job_attempts(
        (AUDIENCE_JOB, "2024-01-27 08:16", None),
        (AUDIENCE_JOB, "2024-01-29 02:59", "2024-01-29 03:30"),
        (AUDIENCE_JOB, "2024-01-29 08:16", "2024-01-29 08:20", {"test_mode": True}),
        ("other", "2024-01-30 08:16", "2024-01-30 08:20"),
    )
    assert report(
        "missed_day_catch_up", subscribers, run_attempts=attempts * 2
    ) == to_multiset(
        (day(-days_late), "A", f"u{3 + days_late}@example.com", "Ana; ", days_late)
        for days_late in (1, 2, 4)
    )


def test_latest_runs_breaks_ties_by_next_run_and_rounds_minutes_down(report):
    early = utc("2024-01-29 08:00")
    late = utc("2024-01-30 08:00")
    due = utc("2024-01-31 08:14:01")
    upcoming = utc("2024-02-01 08:00")
    entries = [
        ("a", early, upcoming),
        ("a", late, due),
        ("a", late, None),
        ("a", None, upcoming),
    ]
    entries += [("A", None, upcoming), ("b", early, None), (None, late, due)]
    registry = [
        dict(zip(("job", "last_run_at", "next_run_at"), row)) for row in entries
    ]
    assert report("latest_runs", run_registry=registry) == to_multiset(
        [
            ("a", 4, late, due, 1),
            ("A", 1, None, upcoming, 0),
            ("b", 1, early, None, None),
        ]
    )


def test_gate_breaches_use_runs_finished_by_attempt_start(report):
    after_load = {"upstream_job": "load"}
    attempts = build_job_attempts(
        ("load", "2024-01-30 02:00", "2024-01-30 02:59"),
        ("load", "2024-01-30 07:00", "2024-01-30 08:00"),
        ("mail", "2024-01-30 07:59", "2024-01-30 08:00", after_load),
        ("mail", "2024-01-30 08:00", "2024-01-30 08:30", after_load),
        ("instant", "2024-01-30 09:00", "2024-01-30 09:00", after_load),
        (
            "trial",
            "2024-01-31 09:00",
            "2024-01-31 09:01",
            {**after_load, "test_mode": True},
        ),
        ("lost", "2024-01-30 09:00", "2024-01-30 09:01", {"upstream_job": "LOAD"}),
    )
    assert report("gate_breaches", run_attempts=attempts * 2) == to_multiset(
        [
            (3, "mail", utc("2024-01-30 02:59"), None, True, False),
            (4, "mail", utc("2024-01-30 08:00"), utc("2024-01-30 08:00"), False, True),
            (7, "lost", None, None, True, False),
        ]
    )


def test_missed_run_spans_are_bounded_by_completed_runs(report):
    completed_times = [
        "2024-01-21 02:59",
        "2024-01-21 03:00",
        "2024-01-25 12:00",
        "2024-01-28 02:00",
    ]
    attempts = build_job_attempts(
        *(("a", start, start) for start in completed_times),
        ("a", "2024-01-23 12:00", None),
        ("a", "2024-01-30 12:00", "2024-01-30 12:00", {"test_mode": True}),
        ("A", "2024-01-26 12:00", "2024-01-26 12:00"),
    )
    assert report("missed_run_spans", run_attempts=attempts) == to_multiset(
        [("a", day(-9), day(-7), 3), ("a", day(-5), day(-5), 1)]
    )


def test_mailable_users_selects_min_non_bounced_address(report):
    subscribers = Subscribers().add(2, is_default="y").add(3, email="none").add(4)
    subscribers.add(5, person_type="J").add(6, email=None).add(7, email="UP@x")
    for email in ("a@x", " A@x", "c@x", "B@x "):
        subscribers.add(1, email=email)
    bounces = [bounce("a@x"), bounce(U4), bounce("UP@x")]
    assert report("mailable_users", subscribers, hard_bounces=bounces) == to_multiset(
        [
            (1, "mailable", 3, "b@x"),
            (2, "no_contact", 0, None),
            (3, "no_address", 0, None),
            (4, "bounced", 1, None),
            (6, "no_address", 0, None),
            (7, "mailable", 1, "up@x"),
        ]
    )


def test_suppression_is_effective_only_for_normalized_addresses(report):
    first = "2024-01-01 10:00"
    last = "2024-01-09 10:00"
    bounces = [
        bounce("a@x", last),
        bounce("a@x", last),
        bounce(" A@x", first),
        bounce("a@x"),
    ]
    bounces += [bounce("B@x"), bounce("b@x\t")]
    assert report("suppression_list", hard_bounces=bounces) == to_multiset(
        [
            ("a@x", 4, 2, utc(first), utc(last), True),
            ("b@x", 1, 1, None, None, False),
            ("b@x\t", 1, 1, None, None, True),
        ]
    )


def test_audience_sizes_count_name_variants_and_use_fallback_on_empty_days(report):
    subscribers = Subscribers().add(1).add(1).add(2, email=U1, name="ANA").add(3)
    days = Days(day(-1), TODAY)
    actual = report(
        "audience_sizes", subscribers, query_args=[days], fallback_recipients=[{}, {}]
    )
    assert actual == to_multiset([(day(-1), "A", 0, 0, 2), (TODAY, "A", 3, 2, 3)])


def test_rule_value_coverage_matches_codes_exactly(report):
    catalog = [
        make_catalog_row(
            "b", age_days=1, only_code="CLUB", unless_code="CLUB", barred_types=["CLUB"]
        ),
        make_catalog_row("C", age_days=1, barred_code="CLUB", only_type="NORMAL"),
    ]
    subscribers = Subscribers().add(1, codes=["CLUB", "CLUB", "club", "", None])
    assert report("rule_value_coverage", subscribers, catalog) == to_multiset(
        [
            ("product_code", "CLUB", 2, ["C", "b"]),
            ("product_code", "club", 1, []),
            ("product_code", "", 1, []),
            ("subscription_type", "CLUB", 0, ["b"]),
            ("subscription_type", "NORMAL", 1, ["C"]),
        ]
    )


def test_source_integrity_distinguishes_duplicate_from_conflicting_parents(report):
    names = [(1, "a"), (2, None), (2, None), (3, None), (3, "")]
    actual = report(
        "source_integrity",
        users=[{"user_id": user_id, "name": name} for user_id, name in names],
        contacts=[{"user_id": user_id} for user_id in (None, 9, 1, 2, 2, 3, 3, 3)],
        order_lines=[
            {"order_id": 1, "recipient_id": None},
            {"order_id": 2, "recipient_id": 2},
        ],
        subscriptions=[
            {"order_id": 1},
            {"order_id": 1, "loaded_at": utc("2024-01-01")},
        ],
    )
    assert actual == to_multiset(
        [
            ("contact_user", 8, 1, 1, 1, 2, 3),
            ("line_user", 2, 1, 0, 0, 1, 0),
            ("line_order", 2, 0, 1, 0, 0, 1),
        ]
    )


def test_funnel_requires_same_joined_row_to_pass_every_stage(report):
    ineligible_cases = [
        {"email": "none"},
        {"is_active": None},
        {"email": " GONE@x"},
        {"person_type": "n"},
    ]
    ineligible_cases += [
        {"product": "PRODUCTOMARCA"},
        {"doc_state": "DR"},
        {"order_type": "CAMBIO"},
        {"age": 4},
    ]
    subscribers = Subscribers().add(20).add(21, email="none").add(21, is_default="N")
    for user_id, overrides in enumerate(ineligible_cases):
        subscribers.add(user_id, **overrides)
    stages = (
        "contact address primary not_bounced person brand live order_type due".split()
    )
    user_counts = [10, 9, 7, 6, 5, 4, 3, 2, 1]
    dropped_counts = [0, 1, 2, 1, 1, 1, 1, 1, 1]
    actual = report("eligibility_funnel", subscribers, hard_bounces=[bounce("gone@x")])
    assert actual == to_multiset(
        zip(range(1, 10), stages, user_counts, dropped_counts, strict=True)
    )


def test_unreached_order_reason_comes_from_line_passing_most_stages(report):
    subscribers = (
        Subscribers().add(1, codes=[]).add(1, codes=[], age=5).add(2, product=None)
    )
    subscribers.add(3, recipient_id=None).add(4).add(5, contact_type="3").add(
        6, email=None
    )
    subscribers.add(7).add(8, order_id=4, person_type="J").add(
        9, codes=[], status="ANULADO"
    )
    reasons = ["no_brand_line", "no_person", "bounced", "no_contact", "no_address"]
    assert report(
        "unreached_orders", subscribers, hard_bounces=[bounce(U4)]
    ) == to_multiset(
        [
            (1, day(-5), "no_line"),
            *((n, day(-3), reason) for n, reason in enumerate(reasons, start=2)),
        ]
    )


def test_segments_overlap_only_on_the_same_day(report):
    catalog = [*ONE_STEP_CATALOG, make_catalog_row("B", age_days=3, only_code="CLUB")]
    catalog += [make_catalog_row(key, age_days=9) for key in "cd"]
    subscribers = (
        Subscribers().add(1, codes=["CLUB"]).add(2, email=U1, name="zoe").add(3, age=4)
    )
    assert report("segment_overlap", subscribers, catalog) == to_multiset(
        [
            ("A", "B", 2, 1, 1, 0.5),
            *(("A", empty_segment, 2, 0, 0, 0.0) for empty_segment in "cd"),
            *(("B", empty_segment, 1, 0, 0, 0.0) for empty_segment in "cd"),
            ("c", "d", 0, 0, 0, None),
        ]
    )


def test_duplicate_sends_count_null_and_empty_names_separately(report):
    subscribers = Subscribers().add(2).add(2).add(3, email=U2)
    for name in ("ANA", "ana", None, ""):
        subscribers.add(1, name=name)
    assert report("duplicate_sends", subscribers) == to_multiset(
        [(TODAY, "A", U1, 4, 3)]
    )


def test_bounce_leaks_detect_case_and_whitespace_mismatches(report):
    subscribers = (
        Subscribers().add(1).add(5, email=U1, age=9).add(2, email=f"{U2}\t").add(3)
    )
    bounces = [
        bounce(address) for address in (U1.upper(), U1.upper(), f" {U1}", U2, U3)
    ]
    assert report("bounce_leaks", subscribers, hard_bounces=bounces) == to_multiset(
        [(U1, f" {U1}", 2, day(-6), TODAY), (U2, U2, 1, TODAY, TODAY)]
    )


def test_only_unnormalized_addresses_bypass_print_exclusion(report):
    subscribers = Subscribers().add(2, codes=["CLUB", "PRINT"])
    subscribers.add(3, codes=["CLUB"], email=U3.upper()).add(
        4, codes=["PRINT"], email=U3, age=4
    )
    for email in (U1, U1.upper(), f" {U1}"):
        subscribers.add(1, codes=["CLUB", "PRINT"], email=email)
    assert report(
        "print_exclusion_leaks", subscribers, CLUB_UNLESS_PRINT_CATALOG
    ) == to_multiset([(TODAY, "A", U1, [f" {U1}", U1.upper()])])


def test_send_is_missed_only_if_all_its_orders_load_after_the_run(report):
    run_at, after_run, next_night = (
        utc(f"2024-01-{at}") for at in ("29 08:16", "29 08:16:01", "31 02:59")
    )
    subscribers = (
        Subscribers().add(1, age=5, loaded_at=run_at).add(2, age=5, loaded_at=after_run)
    )
    subscribers.add(5, age=5, email=U2, loaded_at=next_night).add(
        3, age=5, loaded_at=next_night
    )
    subscribers.add(3, age=5).add(4, age=5, loaded_at=after_run).add(6, age=5, email=U4)
    assert report("late_order_misses", subscribers) == to_multiset(
        [(day(-2), "A", U2, after_run, 2, 0), (day(-2), "A", U3, next_night, 1, 1)]
    )


def test_skipped_steps_include_only_recipients_of_another_step(report):
    catalog = [make_catalog_row("A", age_days=1, only_type="NORMAL")]
    catalog += [
        make_catalog_row(code, age_days=30, only_code=code)
        for code in ("CLUB", "PRINT")
    ]
    subscribers = (
        Subscribers().add(1, codes=["PRINT"]).add(2, codes=["b", None, "C", "b"])
    )
    subscribers.add(3, codes=[None]).add(4, subscription_type="UNIV")
    assert report("skipped_steps", subscribers, catalog) == to_multiset(
        [(U2, day(-3), 30, ["C", "b"]), (U3, day(-3), 30, [])]
    )


def test_upcoming_sends_start_tomorrow_and_aggregate_by_domain(report):
    catalog = [*ONE_STEP_CATALOG, make_catalog_row("B", age_days=3, only_code="CLUB")]
    subscribers = Subscribers().add(1).add(2, age=2, codes=["CLUB"]).add(3, age=-4)
    subscribers.add(4, age=2, email="a@b@")
    assert report("upcoming_sends", subscribers, catalog) == to_multiset(
        [
            (day(1), "example.com", 2, 1, 2, 2 / 3),
            (day(1), "", 1, 1, 1, 1 / 3),
            (day(7), "example.com", 1, 1, 3, 1.0),
        ]
    )


def test_sequence_progress_uses_latest_start_as_of_today(report):
    steps = {"A": 3, "c": 5, "B": 5, "D": 9}
    catalog = [
        make_catalog_row(key, age_days=age, only_type="NORMAL")
        for key, age in steps.items()
    ]
    subscribers = Subscribers().add(1).add(5, email=U1, age=20).add(6, email=U1, age=-1)
    subscribers.add(2, age=9).add(3, subscription_type=None).add(4, age=-1)
    assert report("sequence_progress", subscribers, catalog) == to_multiset(
        [
            (U1, day(-3), 1, 3, TODAY, day(2), ["B", "c"]),
            (U2, day(-9), 4, 0, TODAY, None, []),
            (U3, day(-3), 0, 0, None, None, []),
        ]
    )


def test_mail_pressure_uses_seven_day_window_and_breaks_ties_by_earliest_date(report):
    catalog = [*ONE_STEP_CATALOG, make_catalog_row("B", age_days=3, only_code="CLUB")]
    subscribers = Subscribers().add(2, codes=["CLUB"]).add(2, name="zoe")
    for age in (30, 23, 17, 11):
        subscribers.add(age, email=U1, age=age)
    assert report("mail_pressure", subscribers, catalog) == to_multiset(
        [(U1, 4, 4, 2, day(-14)), (U2, 2, 1, 2, TODAY)]
    )


def test_restart_does_not_extend_sequence(report):
    subscribers = Subscribers()
    for user_id, age in enumerate((60, 60, 50, 41, 40, 20)):
        subscribers.add(user_id, email=U1, age=age)
    assert report("sequence_restarts", subscribers) == to_multiset(
        [
            (U1, 1, day(-60), day(-41), 2),
            (U1, 2, day(-40), day(-40), 0),
            (U1, 3, day(-20), day(-20), 0),
        ]
    )


def test_domain_bounce_rates_count_distinct_normalized_addresses(report):
    contacts = [
        {"email": email} for email in ("a@x", " A@X ", "b@y@x", "c@", "none", None)
    ]
    bounces = [bounce(address) for address in ("A@x", "a@x ", "stranger@x", "c@\t")]
    assert report(
        "domain_bounce_rates", contacts=contacts, hard_bounces=bounces
    ) == to_multiset([("x", 2, 1, 0.5), ("", 1, 0, 0.0)])


def test_reconciliation_filters_by_yesterdays_token_and_segment_project(report):
    subscribers = Subscribers().add(1, age=4, email=f"{U1}\t").add(2, age=4).add(3)
    endpoints = [
        endpoint(U1, token(-1)),
        endpoint(U1, token(-1)),
        endpoint(U2.upper(), token(-1)),
    ]
    endpoints += [endpoint(U2, token(0)), endpoint(U2, token(-1), project_id="other")]
    assert report(
        "endpoint_reconciliation", subscribers, endpoints=endpoints
    ) == to_multiset(
        [
            ("A", U1, "matched", 2),
            ("A", U2, "missing", 0),
            ("A", U2.upper(), "unexpected", 1),
        ]
    )


def test_later_import_does_not_override_opt_out(report):
    endpoints = [
        endpoint(U1, "old", "2024-01-02 08:00", opt_out="ALL"),
        endpoint(U1, "old", "2024-01-03 08:00", opt_out="ALL"),
        endpoint(U1, "older", "2024-01-01 08:00", opt_out="ALL"),
        endpoint(U1, "old"),
        endpoint(U2, "old", opt_out="all"),
        endpoint(U3, "old", opt_out="ALL", project_id="other"),
    ]
    subscribers = Subscribers().add(1, email=f"\t{U1}").add(4, email=U1).add(2).add(3)
    assert report("opt_out_conflicts", subscribers, endpoints=endpoints) == to_multiset(
        [("A", U1, 2, utc("2024-01-03 08:00"))]
    )


def test_bounce_is_attributed_to_latest_send_at_or_before_it(report):
    first = "2024-01-10 08:00"
    second = "2024-01-20 08:00"
    before = "2024-01-10 07:59"
    endpoints = [
        endpoint(U1, token(-21), first),
        endpoint(U1, "z", first),
        endpoint(U1, "list", second),
    ]
    bounces = [
        bounce(U1.upper(), first),
        bounce(U1, first),
        bounce(U1, second),
        bounce(U1, before),
    ]
    bounces.append(bounce(U1))
    assert report(
        "bounce_attribution", endpoints=endpoints, hard_bounces=bounces
    ) == to_multiset(
        [
            (U1, utc(before), None, None, None, None),
            (U1, utc(first), "project-1", token(-21), "A", day(-21)),
            (U1, utc(second), "project-1", "list", None, None),
        ]
    )


def test_delivery_report_excludes_bounces_attributed_to_later_sends(report):
    def make_sent_endpoint(address, offset, **overrides):
        return endpoint(address, token(offset), f"{day(offset)} 08:00", **overrides)

    endpoints = [
        make_sent_endpoint(U1, -9),
        make_sent_endpoint(U1, -9, opt_out="ALL"),
        make_sent_endpoint(U2, -9),
        make_sent_endpoint(U3, -3),
        make_sent_endpoint(U4, -2),
    ]
    endpoints.append(endpoint(U2, "list", f"{day(-8)} 08:00"))
    bounces = [
        bounce(address, f"{day(offset)} 09:00")
        for address in (U1, U2)
        for offset in (-7, -6)
    ]
    assert report(
        "delivery_report", endpoints=endpoints, hard_bounces=bounces
    ) == to_multiset(
        [
            ("A", day(-9), 2, 1, 1, 0.5, 0.5, 0.5),
            ("A", day(-3), 1, 0, 0, 0.0, 0.0, 1 / 3),
            ("A", day(-2), 1, 0, 0, 0.0, 0.0, 0.0),
        ]
    )


def test_active_campaign_without_members_recurs_with_zero_recipients(report):
    schedule = {
        "start_time": "2024-01-20T15:00:00.000Z",
        "end_time": "2024-03-20T08:16:00.000Z",
    }
    campaign = {
        **ONE_STEP_CATALOG[0],
        "is_paused": False,
        "schedule": {**schedule, "frequency": "MONTHLY"},
    }
    assert report("recurring_resends", campaigns=[campaign]) == to_multiset(
        [("cmp-A", utc("2024-02-20 15:00"), 0)]
    )


def test_subscription_history_keeps_only_loads_that_change_an_order(report):
    load_times = [
        None,
        *(
            utc(f"2024-01-{at}")
            for at in ("01 08:00", "01 09:00", "02", "03", "03 09:00")
        ),
    ]
    loads = [
        (0, None),
        (1, None),
        (2, "A"),
        (2, None),
        (3, "A"),
        (4, "B"),
        (4, "A"),
        (5, "A"),
    ]
    rows = [
        {"order_id": 1, "loaded_at": load_times[n], "status": status}
        for n, status in loads * 2
    ]
    versions = [(None, 0, 2), ("A", 2, 4), ("B", 4, 5), ("A", 5, 0)]
    assert report("subscription_history", subscriptions=rows) == to_multiset(
        (1, version, None, None, status, None, None, load_times[start], load_times[end])
        for version, (status, start, end) in enumerate(versions, start=1)
    )


def test_audience_replay_uses_data_as_of_cutoff(report):
    on_time = "2024-01-31 08:16"
    late = "2024-01-31 08:16:01"
    subscribers = Subscribers()
    for i in range(3, 10):
        subscribers.add(i, codes=["CLUB"])
    for i, at in enumerate((utc(on_time), utc(late))):
        subscribers.add(1 + i, codes=["CLUB"], loaded_at=at)
        subscribers.add(3 + i, codes=[], status="ANULADO", loaded_at=at)
        subscribers.add(20 + i, codes=["PRINT"], recipient_id=5 + i, loaded_at=at)
    bounces = [
        bounce(f"u{n}@example.com", at)
        for n, at in enumerate((on_time, late, None), start=7)
    ]
    assert report(
        "audience_replay", subscribers, CLUB_UNLESS_PRINT_CATALOG, hard_bounces=bounces
    ) == to_multiset(
        (TODAY, "A", f"u{user_id}@example.com", "Ana; ") for user_id in (1, 4, 6, 8)
    )


def test_ledger_retains_opt_outs_overwritten_by_upserts(report):
    staged_at = utc("2024-01-29 08:00")
    imported_at = utc("2024-01-30 08:00")
    record = to_quoted_csv("EMAIL", U2, "ALL", digest(U2), "", token(-1))
    staged_row = {
        "file_name": "f",
        "record_no": 1,
        "project_id": "project-1",
        "staged_at": staged_at,
    }
    actual = report(
        "opt_out_ledger",
        Subscribers().add(1),
        endpoints=[
            endpoint(U1, token(0), opt_out="ALL"),
            endpoint(U2, token(-1)),
            endpoint(U2, token(-2), opt_out="ALL"),
        ],
        staged_records=[{**staged_row, "csv_text": record}],
        run_registry=[{"job": "source_load", "last_run_at": utc("2024-01-31 07:00")}],
    )
    assert actual == to_multiset(
        [
            ("project-1", U1, 1, imported_at, imported_at, False),
            ("project-1", U2, 2, staged_at, imported_at, True),
        ]
    )
