"""Jobs over a folder of Parquet tables.

Every job is a function ``job(spark, data_dir)`` that reads the tables it needs
from ``data_dir`` and returns a DataFrame; jobs that keep state (raw and clean
layers, registries, models) write it under a fresh folder of the shared
checkpoint store.
"""
