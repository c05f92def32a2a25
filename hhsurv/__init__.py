"""Household-survey preparation and survival analysis on Spark.

The package turns a person roster and a dwelling file into one analysis row
per school-age child (parents linked, household stand-ins filled in), and fits
Kaplan-Meier curves and a Cox proportional-hazards model of leaving school.
Every step is a DataFrame transformation that runs on the executors.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in executor Python workers (Arrow batch functions) are
# shipped with the task by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
