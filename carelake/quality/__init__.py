"""Data quality: per-table check suites, the quality gate for the nightly load, and cross-table checks."""
