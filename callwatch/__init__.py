"""callwatch: Spark jobs for streams and archives of calls for service.

The library decodes call messages published on a topic, enriches them from a
disposition-code lookup, counts them per type, disposition and time frame
(in batch and as Structured Streaming queries with checkpointed recovery),
keeps the latest state of every call, profiles data quality and lateness,
computes frequency spectra of call series and sampled signals, and turns
streaming progress reports into tables.

Every operator is a DataFrame -> DataFrame function built on Spark SQL, so
the same code serves batch and streaming inputs where the semantics allow.
"""

__version__ = "0.1.0"
