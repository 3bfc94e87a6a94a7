"""DataFrame -> DataFrame operators: matching, current versions, metrics, merge, scoring, quality."""
