"""stallbook: marketplace analytics and data-integrity jobs on Spark.

Reports, whole-table validation, change-feed rules (batch and streaming),
cascades and loads over the marketplace tables, all as DataFrame code.
"""
