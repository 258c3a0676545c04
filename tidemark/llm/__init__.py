"""Operators for preparing training text at scale: deduplication, language
identification, vector search, packing, mixing, sharding and web archives.

Every operator takes a DataFrame and names its columns through parameters;
columns it does not use are left out of its result unless its docstring says
otherwise. The query functions beside them take ``(spark, root)``, where
``root`` holds ``<table>.parquet`` datasets.
"""
