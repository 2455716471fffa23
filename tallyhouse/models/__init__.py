"""Statistical models of the bank's data, trained and applied on Spark."""
