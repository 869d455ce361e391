"""Preparing text corpora for language-model training.

Each module holds one operation over DataFrames; :mod:`scriptorium.llm.jobs`
applies them to whole tables with their production parameters.
"""
