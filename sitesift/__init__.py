"""sitesift: turn captured web pages into a clean document collection with Spark.

The package is organised by what a data team touches:

* ``sources``   – readers and writers with fixed schemas (captures, rules, JSON-lines collections).
* ``functions`` – Column-level building blocks (URL algebra, text cleaning, entity decoding).
* ``operators`` – DataFrame-to-DataFrame operators (HTML token/element tables, extraction,
  link graph, bounded crawl, enrichment, keywords, language profiles, collection analytics).
* ``plans``     – whole jobs composed from operators (document build, site job, site reports).
* ``streaming`` – the incremental document job on Structured Streaming.
* ``jobs``      – one function per named job, taking ``(spark, table_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
