"""abunda: Spark-native analytics for compositional abundance data.

Species profiles of metagenomic samples arrive as long (sample, taxon, value)
rows next to curated sample metadata.  The package turns them into cohorts,
feature datasets (centred log-ratios, abundance filters, encodings, principal
components), reproducible splits and rebalanced training sets, fits binary
classifiers with MLlib and compares them through exact metrics and curves.

Layout:
  sources/    reading and writing tables, panel files, wide exports, reports
  functions/  column expressions (hash draws, species names, safe ratios)
  operators/  DataFrame -> DataFrame building blocks
  plans/      multi-step jobs: feature datasets, model suite, named queries
  streaming/  restartable streaming upserts of profile and metadata deliveries
"""

__version__ = "0.1.0"
