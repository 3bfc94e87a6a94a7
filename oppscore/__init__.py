"""oppscore: find where demand outruns research, as Spark jobs.

From dated fact tables (papers, patents, developer questions, code repositories) and a list of
target subfields, the library matches facts to targets by search phrases, computes windowed
counts, growth rates and top-k statistics per target, merges them into one metric table that keeps
missing apart from zero, standardises the metrics into need / research-intensity / industry-linkage
scores, and lays the targets out on an opportunity map with gap scores and quadrants.

Every operator is a DataFrame -> DataFrame or Column -> Column function built on Spark built-ins.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming", "schemas", "session"]
