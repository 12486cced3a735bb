"""thorax: Spark jobs for curating labelled chest-scan image datasets and
evaluating the classifiers trained on them.

The package is organised by role:

* ``thorax.functions`` - reusable column expressions and small building blocks
  (label cleaning, seeded hashing, scalable ranks, PNG codec helpers).
* ``thorax.sources`` - readers that turn raw inputs (text lists, file listings,
  logs, image bytes) into typed DataFrames.
* ``thorax.operators`` - ``DataFrame -> DataFrame`` transformations: manifest
  curation, sampling, metrics, checkpoint rules, image transforms, models.
* ``thorax.sinks`` - writers for manifests, prediction files, histories, images.
* ``thorax.streaming`` - incremental prediction merging and live metrics.
* ``thorax.plans`` - end-to-end jobs over a folder of tables; each takes
  ``(spark, tables_dir)`` and returns a DataFrame.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
