"""imagelake: image-collection analytics on Spark.

Scan image folders into DataFrames, run pluggable embedding and segmentation
models over them in Arrow batches, audit and save the results as tables, keep a
cell-partitioned vector index in step with the embedding table's change feed,
and answer exact and approximate similarity searches.

Subpackages:

- ``sources``: folder scans and listings, table save and read.
- ``functions``: column expressions (URI keys, folders, vector checks, distances).
- ``models``: the model protocol, stand-in models and lazy CLIP/SAM adapters.
- ``operators``: DataFrame operators (decode, inference, audits, validation,
  change feed, vector index, search, clustering, labels).
- ``plans``: named jobs over the standard tables, each ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming jobs (ingest, feed counts, index sync).
"""

__version__ = "0.1.0"
