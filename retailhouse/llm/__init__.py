"""Operators that prepare text, web pages and vectors for language-model training.

Each module holds one operator with a general DataFrame interface; ``queries``
applies them to the tables of a source folder. All work is dealt out by Spark:
Python only runs on bounded Arrow batches inside tasks, and intermediate tables
go to the folder named by ``spark.checkpoint.dir``.
"""
