"""Spark pipeline that selects, exports and audits daily audiences for a welcome email sequence."""

__version__ = "0.1.0"
