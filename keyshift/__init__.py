"""keyshift: Spark jobs for a batch-loaded statistics store.

The store keeps entity-attribute-value facts in one table per value type, each
row stamped with the load batch that wrote it, next to the batch log and its
feeds.  This package changes the integer width of id columns safely (widen,
audit, narrow back), enforces keys and defaults, writes sorted and partitioned
Parquet layouts, profiles columns, and answers the lookups and reports a data
team runs over the store.  Every job is a DataFrame plan; no table rows pass
through the Python driver.
"""

from keyshift.session import scratch_root, work_path

__all__ = ["scratch_root", "work_path"]
