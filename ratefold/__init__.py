"""ratefold: load and check dated exchange-rate feeds with Spark.

The library turns a fetch log of daily rate files into typed quotes, replaces
whole days in a date-partitioned quote table, keeps an append-only audit log
of every load, and judges the volume of JSON record feeds.  Every step is a
DataFrame transformation or a Spark write; nothing passes through the driver
except per-run scalars such as an audit id offset.
"""

__all__ = ["schemas"]
