"""sparkab: A/B-test analytics as composable Spark DataFrame operations.

Raw product events are landed, typed, deduplicated and collapsed to one row per
user per experiment; variant and segment summaries, lifts, significance tests,
sample-ratio checks and ship decisions are computed from those facts for every
experiment at once.  Every operator is a ``DataFrame -> DataFrame`` function, so
batch jobs and Structured Streaming jobs share the same logic.
"""

from sparkab.spec import ExperimentSpec, DEFAULT_SPEC

__all__ = ["ExperimentSpec", "DEFAULT_SPEC"]
