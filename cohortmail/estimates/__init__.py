"""Approximate and model-based analytics: sketches, risk scores, forecasts and fuzzy matching."""
