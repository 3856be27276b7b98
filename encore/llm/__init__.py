"""Operators for preparing text corpora: extraction, filtering, de-duplication, mixing, tokenising.

Each module holds one operator with its own general interface; :mod:`encore.llm.jobs` applies them to
whole tables. Nothing else in the library imports this subpackage.
"""
