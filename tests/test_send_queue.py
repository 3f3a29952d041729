"""Test the send queue's storage format. All names and addresses are synthetic."""

from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq

from cohortmail.dates import TODAY
from cohortmail.segments import WELCOME_RULES
from cohortmail.sources.local import create_local_df
from cohortmail.sources.stored import StoredTable
from cohortmail.sources.tables import Tables
from cohortmail.streaming.inbox import Inbox
from cohortmail.streaming.sends import send_queue_job
from tests.support import Subscribers, to_multiset, list_data_files


def run_send_queue_job(tables, rules, folder):
    inbox = Inbox(folder / "inbox", "subscriptions")
    inbox.deliver(tables["subscriptions"])
    sources = replace(tables.sources, subscriptions=inbox.stream())
    return send_queue_job(sources, rules, folder / "job").catch_up()


def test_stores_one_row_per_activation_for_all_order_lines_and_sends(
    spark, tmp_path, folder
):
    subscribers = Subscribers().add(1, age=0, codes=["OTRO", "DIGITAL_CON_CLUB"])
    subscribers.add(
        2, age=0, codes=["DIGITAL_CON_CLUB"], name="eva", email="u1@example.com"
    )
    queued_sends = run_send_queue_job(
        Tables(spark, subscribers.write(tmp_path)), WELCOME_RULES, folder
    )
    assert to_multiset(queued_sends) == to_multiset(
        (TODAY + timedelta(WELCOME_RULES[key].age_days), key, "u1@example.com", "Eva; ")
        for key in ("A1", "B2b", "B3", "B4", "B5", "B6", "B7")
    )
    data_files = list_data_files((folder / "job").path)
    assert sum(pq.read_metadata(file).num_rows for file in data_files) == 1


def test_reads_legacy_per_send_queue_format(spark, tmp_path, folder):
    legacy_entries = create_local_df(
        spark,
        [
            (TODAY, "B2b", "u1@example.com", None, None, True),
            (TODAY, "B2b", "u2@example.com", {"greeting": "Eva; "}, None, False),
        ],
        "run_date date, segment string, email string, mail struct<greeting:string>, "
        "exempt_mail struct<greeting:string>, excluded boolean",
    )
    StoredTable(folder / "job" / "queue").replace(legacy_entries)
    tables = Tables(
        spark, Subscribers().add(1, age=2, codes=["DIGITAL_CON_CLUB"]).write(tmp_path)
    )
    queued_sends = run_send_queue_job(tables, {"B2b": WELCOME_RULES["B2b"]}, folder)
    assert to_multiset(queued_sends) == to_multiset(
        [(TODAY, "B2b", "u2@example.com", "Eva; ")]
    )
