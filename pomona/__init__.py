"""pomona: image collections to compact, analysis-ready feature tables on Spark.

The library scans folders and archives of images, labels each image from its
path, decodes and featurises the images across the cluster, standardises the
vectors, reduces them with PCA and exports the results, using Spark's public
DataFrame, ML and Structured Streaming APIs.

Layout:
    sources    -- reading stored files, archives, listings and feature tables
    functions  -- column expressions and small per-row helpers (codecs, resampling)
    operators  -- DataFrame -> DataFrame building blocks
    plans      -- end-to-end jobs over a folder of tables, one per published query
    streaming  -- Structured Streaming jobs
    sinks      -- writers for feature tables, reduced tables and CSV exports
"""

__version__ = "0.1.0"
