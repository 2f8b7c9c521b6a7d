"""roastline: Spark jobs for a coffee-and-tea web shop, its quiz site and its
customer document collection.

Subpackages:

* ``sources``   - table readers, CSV / JSON loaders, partitioned and clustered writers
* ``functions`` - Column-level helpers (text tokens, stemming, JSON, dates, ids)
* ``operators`` - DataFrame-to-DataFrame building blocks (joins, windows, checks,
                  mutations, documents, search, quiz grading)
* ``plans``     - the named jobs, each bound to the shop tables under a folder
* ``streaming`` - Structured Streaming jobs for change feeds and live counters
"""

from roastline.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
