"""spendcurve: Spark-native analytics for cloud cost commitments.

Over an hourly cost-and-usage table and a commitment price list, the package
checks data readiness, decomposes the effective savings rate, sizes hourly
compute commitments exactly (highest discount first, piecewise-linear savings
curve), tests how the optimum moves with the history window, backtests a
baseline commitment, audits purchased commitments and maps the
coverage/utilization frontier.  Every operator is a PySpark DataFrame
transformation built from JVM-side expressions.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
