"""probeflow: Spark jobs over raw signalling-probe topics.

The package reads dumps of the signalling event topic (JSON records of SIP and
Diameter sessions), the output topics of windowed jobs, job settings and
consumer offset commits, and computes the same results as the streaming jobs
that consume those topics: field filters, subscriber masking, outcome counters,
error-code histograms and mean durations per event type and time window, with
their late-data rule, plus audits and reports over the same data.

Layout:
    functions/  column expressions (lenient JSON reads, binary encodings)
    sources/    table and stream readers with the envelope schemas
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole batch jobs and reports over a folder of tables
    streaming/  Structured Streaming versions of the jobs
"""

from probeflow.session import build_session

__all__ = ["build_session"]
