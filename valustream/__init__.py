"""valustream: Spark jobs for mark-to-market valuation messages.

Decode Avro valuation messages from a broker log, group them by scenario in batch or per
micro-batch, build date-ordered trajectories, publish and store them, and report on the
health of the log.  Every job is a DataFrame or Structured Streaming plan.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code inside the functions that run on executors, so Python workers need
# not have it installed; where it is installed this costs only a few kilobytes per task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
