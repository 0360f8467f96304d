"""Batch jobs over a folder of landed tables, one function of (spark, tables_dir) each."""
