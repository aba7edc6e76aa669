"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a DataFrame-in, DataFrame-out interface;
``jobs`` applies them to a folder of tables.  Nothing outside this subpackage
imports it.
"""
