"""DataFrame -> DataFrame operators of the experiment-analytics model."""
