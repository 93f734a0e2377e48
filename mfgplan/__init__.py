"""Manufacturing planning on Spark.

From ERP extracts of jobs, job materials, stock and purchase orders the library finds component
shortages, allocates supply to open work, summarises and projects demand, and trains and applies
regression models for job quantity and product-test duration. Every operation is a DataFrame
transformation, so the same code runs on a laptop and on a large cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
