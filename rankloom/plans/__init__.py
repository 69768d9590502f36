"""End-to-end jobs. Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that also produce files take an optional ``out_dir``; without it they
write to a fresh folder under the shared checkpoint folder.
"""
