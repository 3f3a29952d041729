"""Read-only audits of the audiences, the source data, deliverability and the run history."""
