"""hearth: Spark-native preparation and market analysis of residential property feeds.

The package turns monthly listing and closed-sale extracts into cleaned, validated,
rate-enriched tables, segment summaries, distribution profiles and outlier reports.

Layout:
  functions/  Column expressions (null-safe flags, strict and lenient date parsing, safe division).
  operators/  DataFrame -> DataFrame steps (cleaning, quality rules, dedup, enrichment, features,
              segment summaries, outliers, profiles).
  sources/    Readers for the feed tables, the landed CSV extracts and the rate series; CSV sinks.
  plans/      End-to-end jobs composed from the operators, one function per published table.
  streaming/  Structured Streaming jobs that keep results current as extract files land.
"""

__version__ = "0.1.0"
