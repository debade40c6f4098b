"""Load, merge and report on a city's service requests and traffic accidents with PySpark."""
