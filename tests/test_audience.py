from dataclasses import replace
from datetime import time, timedelta

import pytest
from pyspark.sql import functions as F

from cohortmail.dates import TODAY, Days
from cohortmail.operators import queries
from cohortmail.operators.audience import (
    RULES_PER_PASS,
    select_audience,
    select_sends,
    select_sequence_starts,
    select_sends_by_address,
)
from cohortmail.operators.eligibility import Options
from cohortmail.reports.audiences import (
    compute_change_impact,
    compute_sizes_by_null_policy,
)
from cohortmail.segments import WELCOME_RULES, Rule
from cohortmail.sources.local import create_local_df
from cohortmail.sources.schemas import get_schema_ddl
from cohortmail.sources.tables import Sources, Tables
from tests.support import Subscribers, to_multiset

CLUB_AND_PRINT = ("DIGITAL_CON_CLUB", "DIGITAL_IMPRESO")
BOUNCES = [{"destination": f"{name}@example.com"} for name in ("u25", "u25", "U26")]
WEEK = Days(TODAY - timedelta(3), TODAY + timedelta(3))


def build_edge_case_subscribers() -> Subscribers:
    return (
        Subscribers()
        .add(1)
        .add(2, age=1)
        .add(3, age=1, subscription_type="FIDELIZACION")
        .add(4, age=1, subscription_type="FIDE")
        .add(5, subscription_type="CORTESIA")
        .add(6, subscription_type=None)
        .add(7, age=2, codes=["DIGITAL_SIN_CLUB"])
        .add(8, age=2, codes=["DIGITAL_CON_CLUB"])
        .add(9, age=2, codes=CLUB_AND_PRINT)
        .add(10, age=2, codes=CLUB_AND_PRINT, email=" U10@Example.com ")
        .add(11, age=2, codes=["DIGITAL_CON_CLUB", "DIGITAL_CLUB_IMPRESO"])
        .add(12, age=4, at=time.max)
        .add(13, age=5, codes=["DIGITAL_SIN_CLUB"])
        .add(14, age=5, codes=["PLAN_DIGITAL_SIN_CLUB", None])
        .add(15, age=5, codes=["PLAN_DIGITAL_SIN_CLUB", "OTRO"])
        .add(16, age=12, at=time.min)
        .add(17, age=19, order_type="RENOVACION", person_type="M")
        .add(18, age=6)
        .add(19, name="")
        .add(20, name=None)
        .add(21, name="ana-MARÍA o'higgins")
        .add(22, name="ANA", email="u1@example.com")
        .add(23, codes=["OTRO", "OTRO"])
        .add(24, product="PLAN PRODUCTO MARCA")
        .add(25)
        .add(26)
        .add(27, email="@")
        .add(28, email="no-at-sign")
        .add(29, is_active="N")
        .add(30, is_default="y")
        .add(31, contact_type="3")
        .add(32, person_type="J")
        .add(33, product="PRODUCTOMARCA")
        .add(34, doc_state="DR")
        .add(35, status="ANULADO")
        .add(36, order_type="CAMBIO")
    )


def mail(segment, subscriber_id, greeting="Ana; "):
    return (TODAY, segment, f"u{subscriber_id}@example.com", greeting)


EXPECTED_IDS_BY_SEGMENT = {
    "A1": [2, 3],
    "B1": [3],
    "B2a": [7],
    "B2b": [8, 10, 11],
    "B2c": [11],
    "B3": [1, 1, 5, 23, 24, 26],
    "B4": [12],
    "B5": [13, 15],
    "B6": [16],
    "B7": [17],
}
EXPECTED = to_multiset(
    [
        mail(segment, subscriber_id)
        for segment, ids in EXPECTED_IDS_BY_SEGMENT.items()
        for subscriber_id in ids
    ]
    + [
        mail("B3", 19, ""),
        mail("B3", 20, None),
        mail("B3", 21, "Ana-María O'Higgins; "),
    ]
    + [(TODAY, "B3", "@", "Ana; ")]
)


@pytest.fixture
def edge_dir(tmp_path):
    return build_edge_case_subscribers().write(tmp_path, hard_bounces=BOUNCES)


@pytest.fixture(scope="module")
def tangled(spark, tangled_dir):
    return Tables(spark, tangled_dir)


def test_edge_cases(spark, edge_dir):
    assert to_multiset(queries.all_segments(spark, edge_dir)) == EXPECTED


@pytest.mark.parametrize(
    ("options", "dropped"),
    [
        (Options(normalize_bounces=True), mail("B3", 26)),
        (Options(normalize_exclusion=True), mail("B2b", 10)),
        (Options(one_per_address=True), mail("B3", 1)),
    ],
)
def test_each_option_drops_only_the_expected_row(spark, edge_dir, options, dropped):
    assert to_multiset(
        queries.all_segments(spark, edge_dir, options=options)
    ) == EXPECTED - to_multiset([dropped])


def test_filters_by_custom_brand(spark, edge_dir):
    audience_df = queries.all_segments(spark, edge_dir, options=Options(brand="OM_RCA"))
    assert to_multiset(audience_df) == to_multiset([mail("B3", 33)])


def test_exclusion_applies_across_accounts_but_not_across_days(spark, tmp_path):
    data_dir = (
        Subscribers()
        .add(1, age=2, codes=["DIGITAL_CON_CLUB"])
        .add(2, age=2, codes=["DIGITAL_IMPRESO"], email="U1@EXAMPLE.COM", name="luis")
        .add(3, age=2, codes=["DIGITAL_CON_CLUB"])
        .add(4, age=1, codes=["DIGITAL_IMPRESO"], email="u3@example.com")
        .write(tmp_path)
    )
    assert to_multiset(queries.segment_b2b(spark, data_dir)) == to_multiset(
        [("u3@example.com", "Ana; ")]
    )


def test_all_predicates_must_match_the_same_row(spark, tmp_path):
    data_dir = (
        Subscribers().add(1, subscription_type="UNIV").add(1, age=6).write(tmp_path)
    )
    assert queries.all_segments(spark, data_dir).isEmpty()


def test_null_bounce_empties_every_audience_unless_ignored(spark, tmp_path, caplog):
    tables = Tables(
        spark,
        build_edge_case_subscribers().write(tmp_path, hard_bounces=[*BOUNCES, {}, {}]),
    )
    sizes = {
        key: sum(n for row, n in EXPECTED.items() if row[1] == key)
        for key in WELCOME_RULES
    }
    assert to_multiset(
        compute_sizes_by_null_policy(tables.sources, tables.rules, TODAY)
    ) == to_multiset(
        [("strict", key, 0, 2) for key in sizes]
        + [("ignore", key, sizes[key], 2) for key in sizes]
    )
    assert "2 bounce entries have no address" in caplog.text
    with pytest.raises(ValueError, match="null_bounces"):
        Options(null_bounces="lenient")


def test_duplicate_input_rows_do_not_change_audience(tangled):
    duplicated_sources = Sources(
        *(df.union(df) for df in vars(tangled.sources).values())
    )
    expected_df = select_audience(tangled.sources, tangled.rules, WEEK)
    assert to_multiset(
        select_audience(duplicated_sources, tangled.rules, WEEK)
    ) == to_multiset(expected_df)


def test_new_bounces_only_remove_bounced_addresses(tangled):
    baseline_rows = select_audience(tangled.sources, tangled.rules, WEEK).collect()
    bounced_emails = set(sorted({row.email for row in baseline_rows})[::2])
    new_bounces_df = create_local_df(
        tangled.spark,
        [(email, None) for email in bounced_emails],
        get_schema_ddl("hard_bounces"),
    )
    sources = replace(
        tangled.sources, hard_bounces=tangled["hard_bounces"].union(new_bounces_df)
    )
    result_df = select_audience(sources, tangled.rules, WEEK)
    assert to_multiset(result_df) == to_multiset(
        [row for row in baseline_rows if row.email not in bounced_emails]
    )


def test_date_range_matches_union_of_daily_audiences(tangled):
    days = Days(TODAY - timedelta(1), TODAY + timedelta(1), skipped=frozenset([TODAY]))
    first_day_rows, last_day_rows = (
        to_multiset(select_audience(tangled.sources, tangled.rules, Days.only(day)))
        for day in (days.first, days.last)
    )
    assert (
        to_multiset(select_audience(tangled.sources, tangled.rules, days))
        == first_day_rows + last_day_rows
    )


def test_multi_pass_selection_matches_single_pass(tangled):
    sources, rules = tangled.sources, tangled.rules
    duplicated_rules = {
        f"{prefix}{key}": rule for prefix in "<>" for key, rule in rules.items()
    }
    assert len(duplicated_rules) > RULES_PER_PASS
    sends = select_sends(sources, rules).collect()
    expected = to_multiset(
        [(day, f"{prefix}{key}", email) for prefix in "<>" for day, key, email in sends]
    )

    assert to_multiset(select_sends(sources, duplicated_rules)) == expected
    assert (
        to_multiset(select_sends_by_address(sources, duplicated_rules, Days()))
        == expected
    )
    starts_df = select_sequence_starts(sources, duplicated_rules).select(
        "*", F.inline("sends")
    )
    run_date = F.date_add("activation_date", "age_days")
    assert to_multiset(starts_df.select(run_date, "segment", "email")) == expected


def test_empty_rules_return_empty_audience(tangled):
    assert select_audience(tangled.sources, {}, WEEK).isEmpty()


def test_change_impact_matches_diff_of_current_and_proposed_sends(tangled):
    sources = tangled.sources
    current_rules = tangled.rules
    proposed_rules = {
        key: rule for key, rule in current_rules.items() if key != "B7"
    } | {
        "B2b": replace(current_rules["B2b"], unless_code="OTRO"),
        "B3": replace(current_rules["B3"], age_days=2),
        "new": Rule(4),
    }
    before, after = (
        set(select_sends(sources, r, WEEK).collect())
        for r in (current_rules, proposed_rules)
    )
    diff_sets = (before & after, after - before, before - after)
    expected = [
        (key, *(sum(send.segment == key for send in sends) for sends in diff_sets))
        for key in current_rules | proposed_rules
    ]
    assert to_multiset(
        compute_change_impact(sources, current_rules, proposed_rules, WEEK)
    ) == to_multiset(expected)
