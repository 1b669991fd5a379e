"""Operators that turn crawled text into training data for language models.

Each module holds one operator: a function from DataFrames to a DataFrame.
``starsmith.llm.queries`` runs them over a folder of tables.
"""
