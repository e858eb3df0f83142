"""History and sequence analytics on Spark.

Each package builds on those listed before it:

``runtime``    Spark session, temporary storage, size estimation and concurrent jobs.
``functions``  column expressions: numeric bands, sorted arrays, strict CSV parsing.
``operators``  generic DataFrame transformations over any key, period and measure.
``sources``    input definitions, persisted tables and CSV I/O.
``plans``      the film, basketball and retail jobs and reports built from the operators.
``streaming``  Structured Streaming jobs that maintain the same results incrementally.
"""

__version__ = "0.1.0"
