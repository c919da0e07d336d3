"""Operators that turn raw text tables into language-model training data.

Each module holds one operator on DataFrames; :mod:`riskfeatures.llm.queries` applies them
with production settings to the tables of a data folder.
"""
