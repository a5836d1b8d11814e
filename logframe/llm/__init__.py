"""Operators for preparing language-model training data: scoring, extraction,
filtering, de-duplication, decontamination, tokenisation and formatting.

Each module holds one operator that takes and returns DataFrames;
``queries.py`` applies them to whole tables. Nothing else in the library
imports this package.
"""
