"""marquee: load, clean, publish and analyse film and TV title catalogs on Spark.

The package is a set of DataFrame functions:

* ``marquee.functions`` -- Column expressions: null tokens, whitespace, year parsing, labels.
* ``marquee.sources`` -- table schemas, readers, CSV and JDBC sinks, landing-file parsing.
* ``marquee.operators`` -- cleaning, director credits, first-wins reduction, audits,
  rankings, approximate counts and graph components.
* ``marquee.plans`` -- end-to-end jobs (full load, light load, reports, maintenance),
  each a function of ``(spark, tables_dir)``.
* ``marquee.streaming`` -- Structured Streaming versions of the loads and counts.
"""

__version__ = "0.1.0"
