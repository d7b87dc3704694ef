"""Credit-risk analytics for group lending on PySpark: first-payment-default labels,
borrower, group, branch and loan-history features, profiling, preparation, models and
evaluation, as DataFrame, SQL, MLlib and Structured Streaming jobs."""
