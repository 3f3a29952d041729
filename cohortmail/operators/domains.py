"""Find common email domains and match likely misspellings to them by edit distance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmail.functions.text import domain_of
from cohortmail.operators.eligibility import known_addresses
from cohortmail.sources.folders import materialize, temporary_folder

COMMON_DOMAIN_PERCENT = 1
MAX_TYPO_DISTANCE = 2


def find_common_domains(contacts: DataFrame) -> list[str]:
    """Return domains with at least 1% of all addresses (so at most 100), most frequent first."""
    by_domain = known_addresses(contacts).groupBy(
        domain_of(F.col("address")).alias("domain")
    )
    with temporary_folder(contacts.sparkSession, "domains") as scratch:
        counts = materialize(by_domain.agg(F.count("*").alias("size")), scratch)
        total = counts.agg(F.sum("size")).scalar()
        common_domains = counts.filter(
            F.col("size") * 100 >= total * COMMON_DOMAIN_PERCENT
        ).collect()
    return [
        row.domain
        for row in sorted(common_domains, key=lambda row: (-row.size, row.domain))
    ]


def nearest_domain(domain: Column, common_domains: Sequence[str]) -> Column:
    """Return the edit `distance` and `name` of the nearest common domain.

    Ties are broken by list order. The result is null if none is within `MAX_TYPO_DISTANCE`.
    """

    def score_candidate(name: Column, index: Column) -> Column:
        distance = F.levenshtein(domain, name, MAX_TYPO_DISTANCE)
        return F.struct(
            distance.alias("distance"), index.alias("place"), name.alias("name")
        )

    candidates = F.transform(
        F.lit(list(common_domains)).cast("array<string>"), score_candidate
    )
    return F.array_min(F.filter(candidates, lambda candidate: candidate.distance >= 0))
