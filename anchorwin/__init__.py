"""anchorwin: anchored-window event analytics on Spark.

Joins each episode (an ICU stay) to the events of its first hours, turns
them into one clean feature row per episode, and trains, evaluates and
applies length-of-stay models, together with the cohort statistics that
explain them. Every step is a Spark DataFrame or MLlib job.

Package layout:

- ``sources``    reading raw tables, writing feature tables and reports
- ``functions``  column expressions (labels, buckets, targets, time features)
- ``operators``  reusable DataFrame operators: windowed joins, aggregates,
                 cleaning, ranking, evaluation, splits, text, survival
- ``plans``      the feature sets, cohort reports and modelling workflows,
                 each a job of ``(spark, root)``
- ``models``     estimators MLlib lacks (Cox regression) and model storage
- ``streaming``  incremental versions of the first-day feature jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Pandas and Arrow functions in the jobs call helpers from this
    package; shipping them by value means executors need no installed
    copy of it.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
