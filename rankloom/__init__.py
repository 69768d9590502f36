"""rankloom: combine and evaluate ranked recommendation lists with Spark.

The package is a set of ``DataFrame -> DataFrame`` building blocks:

* ``sources``   read and validate the raw tables (profiles, postings, events,
  impressions, ranked runs, truth) and write submission files;
* ``functions`` column expressions shared by the operators (token lists,
  the region rule, repeatable hash sampling, exact score arithmetic);
* ``operators`` ranking, scoring, fusion, merging, metrics, sampling and
  profiling, all declared with the DataFrame API so Catalyst plans them;
* ``plans``     end-to-end jobs, one per named query, taking ``(spark, data_dir)``;
* ``streaming`` incremental versions of the history and upsert jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
