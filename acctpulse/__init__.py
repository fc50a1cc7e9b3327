"""acctpulse: account-utilization analytics for B2B SaaS data on Apache Spark.

The package turns four raw, dirty exports (accounts, users, subscriptions and
meeting events) into typed staging tables, per-account rollups and one
40-column scorecard of seat use, feature adoption, revenue at risk, health and
next action, plus portfolio reports, data-quality audits, incremental and
streaming refreshes.  Every job is a DataFrame-to-DataFrame transformation
built from Spark's own expressions, so Catalyst and AQE plan the work.

Layout:
    sources    reading raw exports and publishing results
    functions  column expressions: parsing, canonical values, flags, rounding
    operators  DataFrame operators: key checks, dedup, rollups, scores
    plans      whole jobs: staging, summaries, scorecard, reports, audits
    streaming  Structured Streaming versions of the event jobs
"""

__version__ = "0.1.0"
