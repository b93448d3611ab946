"""Operations on text corpora for training language models.

Each module holds one operator with its own interface and, at its end, the query
that applies it to a folder of tables.  Work inside tasks runs on Arrow batches
with numpy; Spark partitions, shuffles and spills the rows.
"""
