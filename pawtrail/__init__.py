"""pawtrail: Spark jobs for the data work around an image classifier.

The package prepares labelled image corpora (listing, seeded per-class splits,
decoding, resizing, partitioned writes), records training histories into a
tracking store and selects the best runs, and scores image requests in batch
or as a stream while reporting bad rows instead of failing.

Sub-packages:

* ``sources``   - table catalog, corpus listing, tracking store, file sinks
* ``functions`` - column expressions and small per-row kernels (hashing,
  paths, JSON tensors, the image codec, area resizing, model wrappers)
* ``operators`` - DataFrame -> DataFrame operators (splits, images, runs,
  model registry, scoring)
* ``plans``     - composed jobs, and ``(spark, tables_dir)`` entry points
* ``streaming`` - Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
