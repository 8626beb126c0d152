"""Operators for preparing language-model training data, and the jobs that run them.

Each operator takes DataFrames and column names and returns a DataFrame; the job
beside it reads ``documents``, ``benchmark``, ``labels`` or ``conversations`` from a
folder and returns one row per document or conversation.
"""
