"""tillwise: retail sales analytics as Spark jobs.

The library cleans raw invoice lines, reports on sales and baskets, segments
customers by RFM score and k-means, builds daily demand features for every
product, fits and backtests demand models, and scores candidate prices.
Every operator is a DataFrame-to-DataFrame function, so a job over the whole
catalogue is one Spark plan.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Grouped-map and batch functions defined here then run on executors that
    do not have the package installed.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    import sys
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
