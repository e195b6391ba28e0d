"""A motor-racing data warehouse on PySpark: loading, streaming, modelling and monitoring."""
