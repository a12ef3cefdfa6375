"""Composed jobs: the slot ingest, backfills, rebuilds and reports.

Modules named ``*_jobs`` hold one function per registered job taking
``(spark, tables_dir)``: it loads the stored tables it reads from
``tables_dir`` and returns the job's DataFrame with its default parameters.
"""
