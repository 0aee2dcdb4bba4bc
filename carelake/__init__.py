"""carelake: Spark-native processing of hospital data.

Clinical documents (CCD XML and HL7 v2) are classified, deduplicated,
converted to FHIR bundles and flattened into person, encounter, condition,
medication and observation tables, with a status ledger and a quarantine.
Bed-capacity workbooks and CSV reports become header-keyed, date-partitioned
tables and ICU occupancy reports.

Every operator is a ``DataFrame -> DataFrame`` function, so the same code
runs in batch jobs and inside Structured Streaming micro-batches.
"""

__all__ = ["session"]
