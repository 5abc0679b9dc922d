"""Operators for preparing language-model training text.

Each module holds one operator with its own DataFrame interface;
:mod:`fleetlens.llm.jobs` applies them to a folder of Parquet tables.
"""
