"""Corpus preprocessing for language model training: filtering, deduplication, redaction, scoring and tokenization.

Per-document operators are column functions. They add only the columns the caller selects, so they are unaffected by
ids, duplicate rows and other column names. Cross-document operators take a DataFrame and document how they handle
each of these.
"""
