"""A retail data warehouse and reporting library built on PySpark."""
