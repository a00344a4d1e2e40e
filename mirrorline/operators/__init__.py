"""DataFrame operators: reduction, merge, staging, control and monitoring."""
