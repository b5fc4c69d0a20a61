"""repdesk: active-selling analytics on Spark.

Sales reporting, customer-portfolio lists, rep activity metrics, lead
handling, price history and streaming feeds for a distributor's fiscal
documents, expressed as DataFrame plans that Catalyst optimizes.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
