"""wellspring: drinking-water PFAS monitoring analytics on Spark.

Raw lab results, the ZIP codes each water system serves, the systems'
survey answers and a public-water-system registry are turned into
analysis-ready tables: a per-system summary, a system table per ZIP prefix
and a population-weighted area table, with data-quality reports, streaming
and incremental variants, and statistical estimators for censored data.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark
built-ins, so Catalyst plans it and the same code runs on a laptop or a
cluster.
"""

__version__ = "0.3.0"
