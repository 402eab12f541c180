"""Spark-native sales analytics for a food wholesaler.

The package lands raw CSV feeds, cleans and deduplicates them, builds a star
schema with marts and an analytics overview, audits and reconciles every layer,
profiles the data, proposes products for order lines that lost theirs, answers
KPI and dashboard queries and forecasts daily product demand with MLlib.

Everything is expressed as lazy DataFrame transformations so that Catalyst can
prune columns, push filters into the Parquet scans and plan joins and
aggregations; only sinks, gates and model fitting run Spark actions.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
