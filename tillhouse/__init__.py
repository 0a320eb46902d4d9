"""Tillhouse: a retail data warehouse built on PySpark.

Loads tables from two stores and an external review file through bronze (raw extracts),
silver (conformed model with history) and gold (star schema) layers, and reports on the result.
"""

__version__ = "0.2.0"
