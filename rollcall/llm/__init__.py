"""Text corpus preprocessing for language-model training.

The operators take DataFrames and are independent of the census; :mod:`rollcall.llm.jobs` applies
them to a directory of tables. Nothing else in Rollcall imports this package.
"""
