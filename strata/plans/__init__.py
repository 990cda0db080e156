"""Business reports.  Each report is a function ``(spark, data_dir, ...)``
that reads the raw tables it needs and returns a lazy DataFrame; the
DataFrame-level building blocks live in :mod:`strata.operators`.
"""
