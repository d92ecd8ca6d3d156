"""Preparation of text corpora for language models, as Spark jobs.

Each module holds one operator; ``queries`` applies them to whole tables.
"""
