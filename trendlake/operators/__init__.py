"""DataFrame-to-DataFrame operators: Silver cleaning, ranking, Gold metrics, serving, quality."""
