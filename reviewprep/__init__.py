"""reviewprep: turn raw user-item reviews into recommender training data on Spark.

Every operator is a plain function from ``DataFrame`` to ``DataFrame`` (or ``Column`` to
``Column``), so steps compose with ``DataFrame.transform`` and run wherever the session runs.
"""

from reviewprep.config import PrepConfig

__all__ = ["PrepConfig"]
