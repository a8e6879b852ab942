"""Caretally loads monthly outpatient care cross-tab reports into a fact table and analyses it.

``functions`` builds column expressions, ``operators`` and ``models`` transform DataFrames,
``sources`` handles I/O, ``jobs`` and ``streaming`` keep a store up to date, and ``plans`` defines
named queries over a folder of Parquet tables.
"""

__version__ = "0.1.0"
