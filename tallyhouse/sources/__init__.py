"""Readers and writers: staged files, workbooks, warehouse tables and relational databases."""
