"""Analysis of training runs: metrics, parameters and workload."""
