"""Preparation of language-model training data: classifiers, filters,
de-duplication, decontamination, source mixing and chat formatting.

Every operator takes and returns DataFrames; beside it stands a job that takes
``(spark, root)`` and applies it to the whole ``documents`` or
``conversations`` table stored under ``root``.
"""
