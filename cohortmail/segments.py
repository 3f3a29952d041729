"""Segment definitions: audience rules and delivery system identifiers for each sequence step."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CodeFilter:
    """A filter on one column, with an optional required code and optional excluded codes."""

    column: str
    only: str | None
    barred: tuple[str, ...] | None

    def passes(self) -> Column:
        code = F.col(self.column)
        predicate = F.lit(True) if self.only is None else code == self.only
        if self.barred is not None:
            predicate &= ~code.isin(*self.barred) if self.barred else code.isNotNull()
        return predicate


@dataclass(frozen=True)
class Rule:
    """Conditions that a single order line must meet for its recipient to be emailed.

    None disables a condition. A null in the data fails every condition on that column.

    Attributes:
        age_days: calendar days from the order's activation to the send.
        only_type: the required subscription type.
        barred_types: excluded subscription types.
        barred_code: an excluded product code; the recipient can still qualify via another line.
        unless_code: addresses that also qualify with this code are excluded.
    """

    age_days: int
    only_type: str | None = None
    barred_types: tuple[str, ...] | None = None
    only_code: str | None = None
    barred_code: str | None = None
    unless_code: str | None = None

    @property
    def type_test(self) -> CodeFilter:
        return CodeFilter("subscription_type", self.only_type, self.barred_types)

    @property
    def code_test(self) -> CodeFilter:
        excluded_codes = None if self.barred_code is None else (self.barred_code,)
        return CodeFilter("product_code", self.only_code, excluded_codes)

    @property
    def exclusion(self) -> "Rule | None":
        """The rule that selects the addresses excluded by `unless_code`."""
        if self.unless_code is None:
            return None
        return replace(self, only_code=self.unless_code, unless_code=None)


@dataclass(frozen=True)
class Segment:
    """A catalog entry. If `sql_file` is set, that file defines the audience instead of the rule."""

    key: str
    display_name: str
    project_id: str
    segment_id: str
    campaign_id: str
    template: str
    rule: Rule
    sql_file: str | None = None


def get_rules_by_segment(segments: Iterable[Segment]) -> dict[str, Rule]:
    """Return rules by segment key, excluding segments defined by a SQL file."""
    return {
        segment.key: segment.rule for segment in segments if segment.sql_file is None
    }


# The ten audiences of the seven-step welcome sequence, with the billing system's type and
# product codes.
WELCOME_RULES = {
    "A1": Rule(1, barred_types=("FIDE", "UNIV", "CORTESIA")),
    "B1": Rule(1, only_type="FIDELIZACION"),
    "B2a": Rule(2, barred_types=("UNIV",), only_code="DIGITAL_SIN_CLUB"),
    "B2b": Rule(
        2,
        barred_types=("UNIV",),
        only_code="DIGITAL_CON_CLUB",
        unless_code="DIGITAL_IMPRESO",
    ),
    "B2c": Rule(2, barred_types=("UNIV",), only_code="DIGITAL_CLUB_IMPRESO"),
    "B3": Rule(3, barred_types=("UNIV",)),
    "B4": Rule(4, barred_types=("UNIV",)),
    "B5": Rule(5, barred_types=("UNIV",), barred_code="PLAN_DIGITAL_SIN_CLUB"),
    "B6": Rule(12, barred_types=("UNIV",)),
    "B7": Rule(19, barred_types=("UNIV",)),
}

SEQUENCE_DAYS = max(rule.age_days for rule in WELCOME_RULES.values())
