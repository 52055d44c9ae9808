"""PII detection and redaction in pure Spark SQL.

High-recall patterns generate overlapping `candidates`. Those that pass strict format validation are
always accepted. The rest are scored by gradient-boosted `trees` trained on annotated `examples`,
and the `detector` accepts those that meet a calibrated threshold per PII kind. Detection is
row-local, so a corpus is scanned once and never shuffled.
"""
