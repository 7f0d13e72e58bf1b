"""tradewire: Spark-native ingestion and analysis of financial trade messages.

Trade messages arrive as FIX (tag=value fields separated by byte 0x01), as
``{key}=value`` text lines (STV) or as opaque XML, wrapped in an envelope
(guid, filename, type, payload bytes, dates) or packed into a Kafka record.
The library decodes them, normalizes them into two record streams (``FIX`` and
``XML_TXT``), sets undecodable messages aside as dead letters, and feeds three
sinks: a republish outbox or topic, a delimited archive and search-index bulk
files.  Every step is a DataFrame-in, DataFrame-out function, so the same code
runs in batch jobs and in Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
