"""lexigroup: comparative corpus analytics on Spark.

The package turns listing pages, manifests and decoded page blocks into a
clean, labelled corpus of submissions and compares how groups of authors
write: keywords, collocates, concordances, sensitivity checks, group
similarity, topic summaries, lexicon scores and social-post trends.

Layout:

* ``sources``   readers and writers for tables, files and HTML pages
* ``functions`` column expressions (text cleaning, tokenising, names)
* ``operators`` DataFrame -> DataFrame operators (the analyses)
* ``plans``     jobs that read a folder of tables and compose operators
* ``streaming`` incremental jobs over arriving posts
"""

__all__ = ["session", "schemas"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python tasks (page parsing, block-wise neighbour search) run functions of
# this package on executors.  Shipping them by value means executors need
# no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
