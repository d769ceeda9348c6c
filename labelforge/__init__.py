"""labelforge: Spark DataFrame jobs for preparing labelled image datasets and evaluating classifiers.

The package is organised by the kind of work:

- ``sources``    read the listing and log tables, and project paths into names, splits and classes;
- ``functions``  column expressions (path rules, array maths, seeded randomness) and small per-row
                 kernels (PNG decoding, resampling) used inside Arrow batches;
- ``operators``  DataFrame-to-DataFrame building blocks: audit, splitting, balancing, scoring,
                 metrics, training analytics, image and attribution jobs;
- ``plans``      end-to-end jobs over a folder of tables, each a function of ``(spark, data_dir)``;
- ``streaming``  Structured Streaming jobs that keep tables current as data arrives;
- ``sinks``      report and table writers.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Python functions shipped to executors (Arrow UDFs, grouped maps) are pickled by value,
    # so executors need no installed copy of this package.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except ImportError:
    pass
