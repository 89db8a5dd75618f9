"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as Parquet (``raw_employees``,
``employee_feed``, ``extract_lines``).  Jobs that compare against SQL carry it
as a top-level ``*_SQL`` constant beside the job; it states the same result in
plain SQL over tables registered under their names.
"""
