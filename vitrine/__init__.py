"""vitrine: a content-based product discovery engine on Spark.

The package turns a scraped product catalog, stored product vectors and a
stream of product-view events into a serving catalog, per-user taste
profiles, ranked lists of unseen products and retrieval-quality reports.
Every operator is a plain ``DataFrame -> DataFrame`` function, shared by
batch jobs and Structured Streaming queries.

Subpackages:

* ``functions`` - column expressions (text cleanup, hashing, vector math, JSON).
* ``sources``   - table readers and writers (Parquet, CSV, JDBC, streams).
* ``operators`` - catalog, vector, search, evaluation, serving and account operators.
* ``streaming`` - stateful streaming jobs over the view topic.
* ``plans``     - end-to-end jobs that read a folder of tables and run a pipeline.
"""

__version__ = "0.1.0"
