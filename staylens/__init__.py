"""staylens: search-to-inquiry analytics for a lodging marketplace, on Spark DataFrames.

From tables of guest searches, guest-to-host contacts and a country lookup, it enriches the
facts with lead times, stay spans and stay buckets, reports duplicate rows, and answers where
demand comes from, how far ahead guests look, which room types and stay lengths they want,
and how often searches are followed by inquiries.
"""

__version__ = "0.1.0"
