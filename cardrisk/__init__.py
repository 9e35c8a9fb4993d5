"""Card-fraud analytics on Spark: loading, profiling, rules, models, evaluation and alerts."""
