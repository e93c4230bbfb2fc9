"""remitlake: payments analytics on Spark.

Customer-profile (KYC) refinement, a remittance star schema with residency history, fraud, tax and
latency analytics, and data-quality checks, written as DataFrame-to-DataFrame operators.

Layout:
    functions   column expressions shared by the operators (alert rule, exact rounding, PII patterns)
    sources     readers and writers: table scans, declared schemas, archives, snapshots, partitioned fact
    operators   the analytics and refinement logic, DataFrame in, DataFrame out
    plans       named jobs that read tables from a folder and run operators
    streaming   Structured Streaming jobs built from the same operators
"""

__all__ = ["config"]
