"""Jobs composed from the operators: cleansing, dimensional model, quality,
profiling, key recovery, analytics, dashboard queries and forecasting."""
