"""Spark jobs for two-cohort gene-expression studies.

Raw probe cells, series-matrix text, sample records and gene-set libraries
are read into long-form DataFrames, cleaned into gene-by-sample matrices,
tested for differential expression and gene-set enrichment, and used to
train and evaluate random-forest and neural-network classifiers.
Every step takes and returns DataFrames so that Spark plans, partitions
and shuffles the work.
"""

CASE = "AML"
CONTROL = "Healthy"
