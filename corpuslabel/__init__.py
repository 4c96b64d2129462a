"""Spark-native topic labelling for scholarly corpora.

The package cleans paper text, builds reproducible training sets, scores
papers with topic models and keeps a published predictions table current by
rescoring only what changed. Everything is expressed as DataFrame operators:

* ``functions`` - column functions (text cleaning, categories, logits).
* ``operators`` - DataFrame to DataFrame steps (eligibility, change
  detection, sampling, checks, models, statistics).
* ``sources`` - readers and writers (Parquet, JSON lines, CSV, HTML pages,
  versioned tables with snapshots).
* ``plans`` - end-to-end jobs and the named reports built on the tables.
* ``streaming`` - Structured Streaming forms of the ingest and refresh jobs.
"""

__version__ = "0.1.0"
