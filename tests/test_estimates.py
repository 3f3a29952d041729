from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from random import Random
from statistics import mean
from zoneinfo import ZoneInfo

import pandas as pd
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from cohortmail.dates import HISTORY, TODAY, ZONE, Days
from cohortmail.estimates import queries, risk, screen, sketches
from cohortmail.estimates.forecast import forecast_sizes
from cohortmail.estimates.matching import match_accounts
from cohortmail.functions.logic import union_all
from cohortmail.reports.audiences import compute_daily_sizes
from cohortmail.segments import Rule
from cohortmail.sources.local import create_local_df
from cohortmail.sources.stored import StoredTable
from cohortmail.sources.tables import Tables
from cohortmail.statements import get_statement
from tests.support import Subscribers, to_multiset, digest, list_data_files, run_sql


@pytest.fixture(params=["medium_dir", "tangled_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def select(query, data_dir):
    return run_sql(query, data_dir).to_pylist()


def test_delay_percentile_rank_error_is_within_half_percent(spark, data_dir):
    delays = defaultdict(list)
    query = "FROM subscriptions WHERE loaded_at NOTNULL AND activated_at NOTNULL"
    for row in select(query, data_dir):
        local_loaded_at = (
            row["loaded_at"].astimezone(ZoneInfo(ZONE)).replace(tzinfo=None)
        )
        minutes = (local_loaded_at - row["activated_at"]) // timedelta(minutes=1)
        delays[f"{row['activated_at']:%Y-%m}"].append(minutes)

    actual = queries.approx_load_delay(spark, data_dir).collect()
    assert to_multiset([row[:2] for row in actual]) == to_multiset(
        [(month, len(d)) for month, d in delays.items()]
    )
    for month, _, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in delays[month]
            assert mean(delay < estimate for delay in delays[month]) <= quantile + 0.005
            assert (
                mean(delay <= estimate for delay in delays[month]) >= quantile - 0.005
            )


def assert_heavy_hitter_estimates(actual, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row.recipient_id: row.n_lines for row in actual}
    assert all(row.n_total == total for row in actual)
    assert {
        key for key, n in exact_counts.items() if n >= 0.005 * total
    } <= estimates.keys()
    assert all(exact_counts[key] >= 0.004 * total for key in estimates)
    assert all(
        abs(n - exact_counts[key]) <= 0.001 * total for key, n in estimates.items()
    )


def test_heavy_hitter_estimates_are_within_error_bounds(spark, data_dir):
    lines = select("FROM order_lines WHERE recipient_id NOTNULL", data_dir)
    actual = queries.approx_heavy_recipients(spark, data_dir).collect()
    assert_heavy_hitter_estimates(
        actual, Counter(line["recipient_id"] for line in lines)
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    line_id = F.col("id")
    recipient_id = (
        F.when(line_id % 200 == 0, -1)
        .when(line_id < 5100, -2)
        .when(line_id > 996_100, -3)
    )
    lines_df = spark.range(0, 1_000_000, 1, 5).select(
        recipient_id.otherwise(line_id).alias("recipient_id")
    )
    exact_counts = Counter(lines_df.toArrow()["recipient_id"].to_pylist())
    assert_heavy_hitter_estimates(
        sketches.find_heavy_recipients(lines_df).collect(), exact_counts
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    known_addresses = select(get_statement("known_addresses"), data_dir)
    bounced = {row["address"]: row["bounced"] for row in known_addresses}
    actual = queries.approx_bounce_screen(spark, data_dir).collect()
    assert sorted(address for address, _ in actual) == sorted(bounced)
    assert all(flagged for address, flagged in actual if bounced[address])
    non_bounced_flags = [flagged for address, flagged in actual if not bounced[address]]
    assert sum(non_bounced_flags) <= 0.01 * len(non_bounced_flags) + 5


def test_large_bloom_filter_is_compact_and_readable_without_spark(spark, folder):
    def make_addresses(start, end):
        return spark.range(start, end).select(
            F.concat("id", F.lit("@x.test")).alias("address")
        )

    bounces_df = make_addresses(0, 200_000).select(
        F.upper("address").alias("destination")
    )
    bloom_df = StoredTable(folder).replace(
        screen.build_bloom_filter(bounces_df.union(bounces_df))
    )
    assert (
        sum(file.stat().st_size for file in Path(folder.path).rglob("*")) <= 4 * 200_000
    )
    assert (
        screen.apply_bloom_filter(make_addresses(0, 200_000), bloom_df)
        .where("NOT maybe_bounced")
        .isEmpty()
    )
    non_bounced_df = screen.apply_bloom_filter(
        make_addresses(200_000, 400_000), bloom_df
    )
    assert non_bounced_df.where("maybe_bounced").count() < 2000

    pages = {
        row["page_no"]: row
        for row in pq.read_table(list_data_files(folder.path)).to_pylist()
    }
    for address in (f"{n}@x.test" for n in range(100)):
        signed_hash = int.from_bytes(
            xxhash.xxh64_digest(address.encode(), seed=42), signed=True
        )
        page_no, word_offset = divmod(signed_hash % pages[0]["n_words"], 1024)
        bit_hash = xxhash.xxh64_intdigest(f"#{address}".encode(), seed=42)
        assert all(
            pages[page_no]["words"][word_offset] >> (bit_hash >> 6 * i & 63) & 1
            for i in range(7)
        )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def assert_scores_meet_baseline(scored_df, expected, key_col, label_col, auc_tolerance):
    """Check the scored rows, their holdout calibration and their AUC against a baseline.

    `expected` holds each key's label, `is_holdout` flag and `group`. The baseline score is the
    group's positive rate in the training set. The AUC and calibration checks are skipped if
    either class has fewer than 100 holdout rows.
    """
    columns = [key_col, label_col, "is_holdout"]
    assert to_multiset(scored_df.select(columns)) == to_multiset(
        [[row[name] for name in columns] for row in expected]
    )
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.score.between(0, 1).all()
    scored_pdf["group"] = scored_pdf[key_col].map(
        {row[key_col]: repr(row["group"]) for row in expected}
    )
    holdout_pdf = scored_pdf[scored_pdf.is_holdout]
    train_pdf = scored_pdf[~scored_pdf.is_holdout]
    if min(holdout_pdf[label_col].sum(), (~holdout_pdf[label_col]).sum()) < 100:
        return
    group_rates = train_pdf.groupby("group")[label_col].mean()
    baseline = holdout_pdf.group.map(group_rates).fillna(train_pdf[label_col].mean())
    labels = holdout_pdf[label_col]
    assert (
        compute_roc_auc(holdout_pdf.score, labels)
        >= compute_roc_auc(baseline, labels) - auc_tolerance
    )
    assert holdout_pdf.score.mean() == pytest.approx(labels.mean(), abs=0.03)


def test_bounce_scores_meet_domain_baseline(spark, data_dir):
    expected = [
        {
            **row,
            "is_holdout": digest(row["address"])[0] in "0123",
            "group": row["domain"],
        }
        for row in select(get_statement("known_addresses"), data_dir)
    ]
    scored_df = queries.bounce_risk_scores(spark, data_dir)
    assert_scores_meet_baseline(scored_df, expected, "address", "bounced", 0.03)


def test_cancellation_scores_meet_subscription_type_baseline(spark, data_dir):
    expected = select(
        """SELECT order_id, count(*) FILTER (status = 'ANULADO') > 0 AS cancelled,
            order_id % 5 = 0 AS is_holdout, min(subscription_type) AS "group"
        FROM subscriptions GROUP BY order_id""",
        data_dir,
    )
    scored_df = queries.cancellation_risk_scores(spark, data_dir)
    assert_scores_meet_baseline(scored_df, expected, "order_id", "cancelled", 0.01)


def test_holdout_labels_do_not_leak_into_saved_model(spark, small_dir, folder):
    examples_df = risk.build_order_examples(Tables(spark, small_dir)["subscriptions"])
    flipped_df = examples_df.withColumn(
        "cancelled", F.col("cancelled") != F.col("is_holdout")
    )
    model = risk.RiskModel(folder / "honest", risk.ORDER_FEATURES, "cancelled")
    flipped_model = replace(model, folder=folder / "misled")
    scored_pdf = model.train_and_score(examples_df).toPandas().set_index("order_id")
    flipped_model.train_and_score(flipped_df)

    rescored_pdf = flipped_model.score(examples_df).toPandas().set_index("order_id")
    assert (rescored_pdf.score - scored_pdf.score).abs().max() < 1e-4
    holdout_pdf = scored_pdf[scored_pdf.is_holdout]
    metrics = model.held_out_quality.read().first()
    assert metrics.auc == pytest.approx(
        compute_roc_auc(holdout_pdf.score, holdout_pdf.cancelled)
    )
    assert metrics.mean_score == pytest.approx(holdout_pdf.score.mean())


def test_model_learns_per_category_rates_for_high_cardinality_feature(spark, folder):
    domain = F.col("id") % 200_000
    examples_df = spark.range(600_000).select(
        domain.cast("string").alias("domain"), (domain % 2 == 0).alias("bounced")
    )
    model = risk.RiskModel(folder, ["domain"], "bounced")
    scored_df = model.score(examples_df, model.train(examples_df))
    assert scored_df.where((F.col("score") > 0.5) != F.col("bounced")).isEmpty()


def test_forecast_learns_weekly_seasonality_and_flags_only_anomalies(spark):
    rng = Random(5)
    outage_day = TODAY - timedelta(40)
    spike_day = TODAY - timedelta(10)
    days = [TODAY + timedelta(n) for n in range(-200, 15)]
    baseline = {day: 600 if day.weekday() > 4 else 1000 for day in days}
    sizes = {day: int(rng.gauss(size, size**0.5)) for day, size in baseline.items()}
    sizes |= {outage_day: 0, spike_day: 3000} | {day: 5 for day in days if day > TODAY}
    history_df = create_local_df(
        spark,
        [(day, "A", n) for day, n in sizes.items()],
        "run_date date, segment string, n_rows long",
    )

    actual = forecast_sizes(history_df, {"A": Rule(1)}, TODAY).collect()
    assert {row.run_date for row in actual if row.is_unusual} == {outage_day, spike_day}
    future_rows = [row for row in actual if not row.is_settled]
    assert [row.run_date for row in future_rows] == days[-14:]
    for row in future_rows:
        assert row.expected == pytest.approx(baseline[row.run_date], rel=0.1)
        assert row.low < baseline[row.run_date] < row.high


def test_forecast_backtest_predicts_holdout_orders(spark, data_root):
    tables = Tables(spark, str(data_root / "sf0.1"))
    cutoff = date(2023, 11, 1)
    days = Days(HISTORY.first, cutoff + timedelta(28))
    past_orders_df = tables["subscriptions"].where(
        F.col("activated_at").cast("date") < cutoff
    )
    known_sizes_df = compute_daily_sizes(
        replace(tables.sources, subscriptions=past_orders_df), tables.rules, days
    )
    forecast_df = (
        forecast_sizes(known_sizes_df, tables.rules, cutoff)
        .where("NOT is_settled")
        .drop("n_rows")
    )
    backtest = forecast_df.join(
        compute_daily_sizes(tables.sources, tables.rules, days), ["run_date", "segment"]
    )
    backtest = backtest.toPandas()

    assert (
        backtest.expected - backtest.n_rows
    ).abs().sum() < 0.15 * backtest.n_rows.sum()
    assert backtest.n_rows.between(backtest.low, backtest.high).mean() > 0.95


def test_forecast_covers_every_day_and_segment(spark, data_dir):
    forecast_pdf = queries.audience_size_forecast(
        spark, data_dir, horizon_days=4
    ).toPandas()
    assert len(forecast_pdf) == 400 * len(Tables(spark, data_dir).segments)
    future_pdf = forecast_pdf[~forecast_pdf.is_settled]
    assert (future_pdf.n_rows <= future_pdf.low).all()
    assert future_pdf.expected.between(future_pdf.low, future_pdf.high).all()
    assert not future_pdf.is_unusual.any()


# Synthetic (name, email) accounts. Each inner list holds the accounts of one person.
PEOPLE = [
    [
        ("María José Pérez", "mj.perez@correo.test"),
        ("PEREZ, MARIA JOSE", " MJPerez@Correo.test\t"),
        ("Maria Pérez", "mj.perez+news@corre.test"),
        (
            "Mari\N{COMBINING ACUTE ACCENT}a José Peerez",
            '"home" <mj_perez@correo.test>',
        ),
    ],
    [
        ("Ignacio Valdés", "nacho@correo.test"),
        ("Ignacio Valdes", "nacho@correo.test, ivaldes4471@work.test"),
        ("Igancio Valdés", "ivaldes4471@work.test"),
    ],
    [("Mario Soto Rojas", "soto@correo.test")],
    [("Maria Soto Rojas", "soto@correo.test")],
    [("Luis Soto Rojas", "soto@correo.test")],
    [("Juan Díaz", "juan.diaz@correo.test")],
    [("Juan Díaz", "juan.diaz@elsewhere.test")],
    [(None, "nameless@correo.test")],
    [("", "nameless@correo.test")],
    [("Maria Lagos", "lagos@correo.test")],
    [("Marta Lagos", "lagos@correo.test")],
    [("Marina Lagos", "lagos@correo.test")],
    [("Marina Vera", "vera@correo.test")],
    [("Juan Perez", "juan1985@correo.test")],
    [("Juan Perez", "juan1985@elsewhere.test")],
    [("Ana a", "none@none.test")] * 3,
    *([(f"Ana {letter}", "none@none.test")] for letter in "bcdefghij"),
    *([(f"Rosa {middle} Vidal", "none@none.test")] for middle in ("", "Elena", "Luz")),
    *([("Eva Mora", f"{n}@correo.test")] for n in range(200)),
]


def test_matching_links_spelling_variants_but_not_distinct_people(spark, tmp_path):
    subscribers, expected = Subscribers(), []
    for accounts in PEOPLE:
        primary_id = len(expected)
        for user_id, (name, email) in enumerate(accounts, start=primary_id):
            subscribers.add(user_id, name=name, email=email)
            expected.append((user_id, primary_id, len(accounts), user_id == primary_id))
    actual_df = queries.duplicate_subscriber_matching(
        spark, subscribers.write(tmp_path)
    )
    assert to_multiset(actual_df) == to_multiset(expected)


@pytest.mark.parametrize("n_names", [9, 10_000])
def test_exact_duplicates_match_when_many_names_share_an_email(spark, n_names):
    letters = F.translate(
        F.md5((F.col("id") % n_names).cast("string")), "0123456789", "ghijklmnop"
    )
    accounts_df = spark.range(n_names + 1).select(
        F.col("id").alias("user_id"),
        F.concat(F.lit("Ana "), F.left(letters, F.lit(12))).alias("name"),
        F.lit("none@none.test").alias("email"),
    )
    matched_df = match_accounts(
        accounts_df.drop("email"), accounts_df.drop("name")
    ).where("n_accounts > 1")
    assert to_multiset(matched_df) == to_multiset(
        [(0, 0, 2, True), (n_names, 0, 2, False)]
    )


def test_matching_finds_injected_duplicates_with_high_precision_and_recall(
    spark, medium_dir
):
    rng, tables = Random(6), Tables(spark, medium_dir)
    originals = select(
        r"""SELECT user_id, min(name) AS name, min(email) AS email
        FROM users JOIN contacts USING (user_id)
        WHERE regexp_matches(name, '^\pL{5,} \pL') AND regexp_full_match(email, '[\w.]+\d@[\w.-]+')
        GROUP BY user_id ORDER BY user_id""",
        medium_dir,
    )
    name_mutations = [
        str.swapcase,
        lambda name: ", ".join(reversed(name.split())),
        lambda name: name[:2] + name[3:],
        lambda name: name[0] + name[2] + name[1] + name[3:],
    ]
    email_mutations = [
        str.upper,
        lambda email: email.replace("@", "+promo@"),
        lambda email: email[:-1],
    ]
    injected_rows = [
        (-user_id, rng.choice(name_mutations)(name), rng.choice(email_mutations)(email))
        for user_id, name, email in map(dict.values, rng.sample(originals, 500))
    ]
    injected_df = create_local_df(
        spark, injected_rows, "user_id bigint, name string, email string"
    )

    actual_df = match_accounts(
        *(union_all([tables[name], injected_df]) for name in ("users", "contacts"))
    )
    detected_duplicates = actual_df.where("NOT is_primary").collect()
    n_true_positives = sum(row.person_id == -row.user_id for row in detected_duplicates)
    assert n_true_positives >= 0.98 * len(injected_rows)
    assert n_true_positives >= 0.98 * len(detected_duplicates)


def test_each_account_maps_to_exactly_one_person(spark, data_dir):
    actual = queries.duplicate_subscriber_matching(spark, data_dir).collect()
    accounts = select("SELECT DISTINCT user_id FROM users", data_dir)
    assert to_multiset([row[:1] for row in actual]) == to_multiset(accounts)
    cluster_sizes = Counter(row.person_id for row in actual)
    assert {
        row.user_id: row.n_accounts for row in actual if row.is_primary
    } == cluster_sizes
