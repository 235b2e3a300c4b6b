"""Vocabulary-based text mining of clinical notes: entities, codes, risks, sections and summaries."""
