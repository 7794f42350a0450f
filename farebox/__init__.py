"""farebox: a Spark-native monthly trip-record pipeline.

Landed monthly trip files flow through bronze (raw), silver (cleansed and
enriched) and gold (daily summary) layers, joined to a versioned (SCD type 2)
zone dimension, and are exported as partitioned JSON.  Every step is a
composable ``DataFrame -> DataFrame`` function; only ``sources`` and the
``plans.lakehouse`` store touch storage.
"""

__all__ = ["schema"]
