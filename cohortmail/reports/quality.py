"""Data quality checks across the source tables and against the segment catalog."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmail.functions.logic import union_all
from cohortmail.operators.eligibility import get_contact_addresses
from cohortmail.operators.graph import group_by_shared_keys
from cohortmail.segments import Rule
from cohortmail.sources.local import create_local_df
from cohortmail.sources.tables import Sources


def _count_parent_keys(parent: DataFrame, key: str) -> DataFrame:
    """Count total and distinct rows for each `key` value in a parent table."""
    distinct_rows = parent.groupBy(parent.columns).agg(F.count("*").alias("n_copies"))
    return distinct_rows.groupBy(F.col(key).alias("key")).agg(
        F.sum("n_copies").alias("n_parents"), F.count("*").alias("n_versions")
    )


def _check_foreign_key(
    relationship: str, child: DataFrame, key: str, parent_keys: DataFrame
) -> DataFrame:
    n_parents = F.col("n_parents")
    n_versions = F.col("n_versions")
    conditions = {
        "n_rows": F.lit(True),
        "n_null": F.col("key").isNull(),
        "n_orphan": F.col("key").isNotNull() & n_parents.isNull(),
        "n_single": n_parents == 1,
        "n_repeated": (n_parents > 1) & (n_versions == 1),
        "n_conflicting": n_versions > 1,
    }
    counts = [
        F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0)).alias(name)
        for name, condition in conditions.items()
    ]
    child_keys = child.groupBy(F.col(key).alias("key")).count()
    return child_keys.join(parent_keys, "key", "left").agg(
        F.lit(relationship).alias("link"), *counts
    )


def check_referential_integrity(sources: Sources) -> DataFrame:
    """Count child rows with null, orphaned or ambiguous foreign keys for each relationship."""
    user_keys = _count_parent_keys(sources.users, "user_id")
    order_keys = _count_parent_keys(sources.subscriptions, "order_id")
    return union_all(
        [
            _check_foreign_key("contact_user", sources.contacts, "user_id", user_keys),
            _check_foreign_key(
                "line_user", sources.order_lines, "recipient_id", user_keys
            ),
            _check_foreign_key(
                "line_order", sources.order_lines, "order_id", order_keys
            ),
        ]
    )


def compute_code_coverage(
    subscriptions: DataFrame, order_lines: DataFrame, rules: Mapping[str, Rule]
) -> DataFrame:
    """List each type and product code in the data or rules, with its row count and segments.

    A code that is referenced by segments but has no rows is probably a typo in a rule.
    """
    segments_by_code = defaultdict(set)
    for key, rule in rules.items():
        for code in (rule.only_type, *(rule.barred_types or ())):
            segments_by_code["subscription_type", code].add(key)
        for code in (rule.only_code, rule.barred_code, rule.unless_code):
            segments_by_code["product_code", code].add(key)
    rule_codes = create_local_df(
        subscriptions.sparkSession,
        [
            (field, code, sorted(keys))
            for (field, code), keys in segments_by_code.items()
            if code is not None
        ],
        "field string, code string, segments array<string>",
    )
    tables = {"subscription_type": subscriptions, "product_code": order_lines}
    codes = union_all(
        table.select(F.lit(field).alias("field"), F.col(field).alias("code"))
        for field, table in tables.items()
    )
    code_counts = (
        codes.filter(F.col("code").isNotNull()).groupBy("field", "code").count()
    )
    return code_counts.join(rule_codes, ["field", "code"], "full").select(
        "field",
        "code",
        F.coalesce("count", F.lit(0)).alias("n_rows"),
        F.coalesce("segments", F.array()).alias("segments"),
    )


def cluster_linked_accounts(contacts: DataFrame) -> DataFrame:
    """Group users into connected components linked by shared addresses."""
    users = contacts.select(F.col("user_id").alias("node")).dropna().distinct()
    clusters = group_by_shared_keys(
        users, get_contact_addresses(contacts).toDF("node", "key")
    )
    return clusters.toDF("user_id", "cluster_id", "cluster_size")
