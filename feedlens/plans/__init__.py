"""Named jobs: each reads the event tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters whose defaults
are the standard run (experiment windows, arms, run times).  Jobs that write
tables take an output path as well.
"""
