"""DataFrame-to-DataFrame operators of the NAV anomaly workload."""
