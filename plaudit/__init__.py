"""plaudit: predicts which product reviews readers will find helpful.

Turns raw product reviews and their reader votes into helpfulness labels,
writing-style and sentiment numbers, text vectors and trained classifiers,
and reports how well those classifiers predict which reviews readers will
find helpful.  Every step is a DataFrame transformation or a Spark ML stage.

Layout:

* ``plaudit.functions`` -- Column expressions (votes, style counts, tokens).
* ``plaudit.operators`` -- DataFrame -> DataFrame jobs and reports.
* ``plaudit.plans``     -- Spark ML feature chains, classifiers, experiments.
* ``plaudit.sources``   -- table readers, JSON review ingest, results table.
* ``plaudit.streaming`` -- Structured Streaming jobs.
* ``plaudit.jobs``      -- one ``(spark, data_dir) -> DataFrame`` entry per job.
"""

__version__ = "0.1.0"
