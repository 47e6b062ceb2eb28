"""Structured Streaming jobs that keep warehouse tables up to date.

Each ``start_*`` function takes any streaming DataFrame and returns the running query. The
corresponding job runs that query over all available files of a dataset and returns the stored
result; rerun it with the same ``warehouse_dir`` to process only new files.

Corrections arrive weeks late, so no job uses a watermark and late rows are never dropped.
"""
