"""Batch pipelines, organised into one package per domain.

Each package contains DataFrame transformations and the jobs that read and write their data. Its
``queries`` module runs them against a data directory, as functions of ``(spark, data_dir)``.
"""
