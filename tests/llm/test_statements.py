"""Check the text deduplication reports against their brute-force reference SQL."""

import pytest

from cohortmail.llm.queries import near_duplicates, repeated_passages
from cohortmail.statements import get_statement
from tests.support import assert_matches_sql


@pytest.mark.parametrize("tables", ["corpus_dir", "medium_dir"])
@pytest.mark.parametrize("report", [near_duplicates, repeated_passages])
def test_report_matches_reference_sql(spark, request, report, tables):
    data_dir = request.getfixturevalue(tables)
    assert assert_matches_sql(
        report(spark, data_dir), get_statement(report.__name__), data_dir
    )
