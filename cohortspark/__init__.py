"""cohortspark: Spark jobs that compare how provider groups are paid under different payment models.

The library prices visit records from a fee schedule, rolls them up to providers and practices,
scores patient risk from diagnosis codes, fills missing provider features, allocates practice
revenue under fee-for-service, capitation and hybrid formulas, builds comparable cohorts by
coarsened exact matching, and reports stratified tables and quantile gaps.  Every operator is a
function of DataFrames, so Catalyst plans and distributes the work.
"""

import sys

from pyspark import cloudpickle

from cohortspark.config import StudyConfig

# Python functions run on executors (pandas UDFs, grouped pandas maps) are shipped by value, so
# workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["StudyConfig"]
