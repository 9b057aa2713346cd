"""caseaudit: monthly audit sampling and workload reporting on Spark DataFrames.

The package draws reproducible, quota-driven audit samples per employee and month, summarises
and validates them before publishing, and pivots workload metric feeds into per-employee
matrices whose columns are discovered from the data. Everything is expressed with Spark's
DataFrame API so that Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
