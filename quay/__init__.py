"""quay: data-lake jobs on Spark.

Keyed-table maintenance (load, merge, upsert, delete, publish), event-stream
windowing with watermarks, awkward-input decoding (escaped JSON, embedded XML,
custom record separators, drifting schemas), spatial and CAD file conversion,
and extension points for user functions.  Every operator is a plain function
from DataFrames (or Columns) to DataFrames (or Columns), so jobs compose with
``df.transform`` and stay inside Catalyst.
"""

__version__ = "0.1.0"
