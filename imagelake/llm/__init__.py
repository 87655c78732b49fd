"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame with an id and a text column;
:mod:`imagelake.llm.jobs` applies them to the ``documents`` table of a folder.
"""
