"""hydroweek: weekly hydropower reservoir and rainfall analytics on Apache Spark.

The package loads landed API responses and feeds into Parquet tables, rolls daily
station rainfall up to ISO weeks, compares reservoir levels with their seasonal band
and with the year before, and serves trend, extreme-week and key-figure reports.
Everything is expressed with the DataFrame API so that Catalyst plans it.

Layout:
    functions/   column expressions (exact rounding, ISO weeks, text, area codes)
    sources/     readers and decoders of landed data (responses, feeds, catalogue)
    operators/   reusable DataFrame -> DataFrame operators (joins, rollups, windows...)
    plans/       the named models, marts and reports built from the operators
    jobs/        loaders and refresh jobs that write tables
    streaming/   incremental (Structured Streaming) variants of the loads
"""

__version__ = "0.1.0"
