"""Whole jobs: staging, per-account summaries, the scorecard, reports and audits."""
