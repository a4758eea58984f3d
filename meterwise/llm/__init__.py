"""Preparation of text corpora for training language models.

One module per operation. Each takes and returns DataFrames, works on whole
texts, and treats a null text as an empty one. :mod:`meterwise.llm.queries`
applies the operations to a folder of tables.
"""
