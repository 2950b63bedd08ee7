"""Collect, clean and analyse the capacity reports that gas carriers post on their websites."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few Python helpers that run inside tasks, so that
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
