"""plateau: retention analytics on competition histories, as Spark DataFrame jobs.

The library turns raw strength-sport meet results into a clean, deduplicated
entry history, builds one row per lifter and year with tenure, progress,
personal-best and bomb-out features, labels who does not come back the next
year, profiles the result and trains and evaluates churn models with
time-ordered validation.

Layout:

* ``sources``   -- declared-schema readers and writers, checked lookups
* ``functions`` -- column expressions (normalisation, dates, safe maths)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- whole queries and jobs taking ``(spark, source_dir)``
* ``streaming`` -- incremental versions of the cleaning and churn jobs
"""

__version__ = "0.1.0"

__all__ = ["spec"]
