"""modelyard: Spark-native data work around tabular machine-learning models.

Landing batches without duplicates, cleaning and profiling them, checking
quality and drift, preparing features and reproducible splits, training and
evaluating MLlib models, deciding promotions, scoring tables and streams, and
monitoring prediction logs.  Every operator is a DataFrame transformation; the
``plans`` package composes them into jobs that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
