"""Batch pipelines: data cleaning, the nightly run, warehouse loads, history tables and file interchange."""
